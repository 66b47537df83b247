"""How streams cut what is there into triggers: by its amount, not by the number of files it came in."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from bookpulse.streaming import trades as st

START = datetime(2025, 9, 1)


def trade_files(spark, folder: str, files: int = 5) -> str:
    """Made-up trades in several files; each file repeats the last trade of the one before."""
    for file in range(files):
        numbers = range(10 * file - (file > 0), 10 * file + 10)
        rows = [(n, "A_USDT", START + timedelta(minutes=n), 2.0, 3.0, "buy", START + timedelta(minutes=n, seconds=file)) for n in numbers]
        spark.createDataFrame(rows, st.TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def triggers(table: str) -> list[str]:
    return sorted(name for name in os.listdir(table) if name.startswith("batch_id="))


def test_trade_files_are_ingested_at_once(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    st.run_ingest(spark, trade_files(spark, f"{scratch_dir}/trades"), table, f"{scratch_dir}/checkpoint")
    assert triggers(table) == ["batch_id=0"]
    assert sorted(row.trade_id for row in st.read_trade_table(spark, table).collect()) == list(range(50))


def test_spikes_of_small_files_share_a_trigger(spark, scratch_dir):
    table = f"{scratch_dir}/hours"
    st.run_spikes(spark, trade_files(spark, f"{scratch_dir}/trades"), table, f"{scratch_dir}/checkpoint")
    assert len(triggers(table)) <= 2  # the second one has no trades and only moves the watermark
    counts = spark.read.parquet(table).groupBy("hour_start").max("trade_count").collect()
    assert [row[1] for row in counts] == [50]
