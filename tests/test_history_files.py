"""Importing log and event files from folders: each file once, whatever comes when."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from bookpulse.operators.logs import scan_wide_logs
from bookpulse.sources.events import parse_event_files
from bookpulse.streaming.history_files import HistoryTables, import_history, read_history
from tests.compare import rows_of


def test_files_are_imported_once(spark, data_root, tmp_path):
    tables = HistoryTables(str(tmp_path / "tables"))
    logs, events = tmp_path / "desk logs" / "a+b", tmp_path / "events"
    stored = {name: spark.read.parquet(f"{data_root}/sf0.01/{name}_files.parquet").collect() for name in ("log", "event")}

    def save(rows, folder: Path) -> None:
        for row in rows:
            file = folder / row.path
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(row.body.encode())

    folders = str(logs.parent), str(events)
    save(stored["log"][:1], logs)
    events.mkdir()
    assert import_history(spark, *folders, tables).where("kind = 'event'").count() == 0
    save(stored["log"][1:], logs)
    save(stored["event"], events)
    for _ in range(2):  # the second time there is nothing new
        found = import_history(spark, *folders, tables, files_per_trigger=1)

    log_rows, event_rows = read_history(spark, tables)
    files = {name: spark.read.parquet(f"{data_root}/sf0.01/{name}_files.parquet") for name in ("log", "event")}
    expected = scan_wide_logs(files["log"].withColumn("path", F.concat(F.lit("a+b/"), "path")))
    assert rows_of(log_rows) == rows_of(expected)
    assert rows_of(event_rows) == rows_of(parse_event_files(files["event"]))
    assert found.count() == log_rows.count() + event_rows.count()
    timed = found.where("kind = 'check' and at is not null").first()
    source = log_rows.where((F.col("path") == timed.path) & (F.col("symbol") == timed.symbol) & (F.col("check_no") == timed.no)).first()
    local = timed["at"].hour * 3600 + timed["at"].minute * 60 + timed["at"].second + 3600
    assert sum(int(part) * size for part, size in zip(source.check_time.split(":"), (3600, 60, 1))) == local % 86400
