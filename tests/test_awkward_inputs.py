"""Small inputs worked out by hand for cases that the stored tables lack. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bookpulse.functions.numbers import depth_text
from bookpulse.operators import trades as tr
from bookpulse.operators.logs import scan_wide_logs
from bookpulse.plans import books, logs, markets, reports, state
from bookpulse.sources.events import parse_event_files
from bookpulse.sources.state import local_iso_text
from tests.compare import csv_files

DAY = dt.datetime(2025, 3, 1)
BOOK = "Price Amount Total\n101 5 505\n100.5\nSpread\n1 (+1.00%)\n100 5 500"


def at(hour: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def save_captures(spark, folder, rows):
    schema = "symbol string, check_ts timestamp, attempt int, captured_at timestamp, book_text string, tape_text string"
    save(spark, folder, "captures", [(s, ts, 1, ts, text, None) for s, ts, text in rows], schema)


@pytest.mark.parametrize(
    "amount, text",
    [(0.0, "$0"), (7.4, "$7"), (999.0, "$999"), (1000.0, "$1.0K"), (8949.0, "$8.9K"), (2_500_000.0, "$2.50M")],
)
def test_depth_text(spark, amount, text):
    assert spark.range(1).select(depth_text(F.lit(amount))).first()[0] == text


def test_success_while_unlisted_does_not_split_a_skip_streak(spark, scratch_dir):
    save(spark, scratch_dir, "checks", [(at(h), at(h)) for h in range(1, 6)], "check_ts timestamp, started_at timestamp")
    listed, empty = json.dumps([["X_USDT", 1.0]]), "[]"
    versions = [("m.json", at(0), listed), ("m.json", at(2), empty), ("m.json", at(3), listed)]
    save(spark, scratch_dir, "roster_files", versions, "path string, saved_at timestamp, body string")
    # Skipped at 1, read at 2 while unlisted, skipped at 3 and 4, read at 5.
    save_captures(spark, scratch_dir, [("X_USDT", at(2), BOOK), ("X_USDT", at(5), BOOK)])
    got = [tuple(r) for r in markets.skip_streaks(spark, scratch_dir).collect()]
    assert got == [("X_USDT", at(1), at(4), 3, at(5))]
    changes = {(r.saved_at, r.symbol, r.change) for r in markets.roster_changes(spark, scratch_dir).collect()}
    assert changes == {(at(2), "X_USDT", "removed"), (at(3), "X_USDT", "added")}


def test_pivot_and_export_keep_gaps_and_files_of_different_width(spark):
    rows = [
        (DAY.date(), "A_USDT", 1, "CHECKED", "01:00:00", None, "$1 / $2"),
        (DAY.date(), "A_USDT", 3, "WARNING", "03:00:00", "A1:CRITICAL", "$3 / $4"),
        (DAY.date(), "B_USDT", 1, "CHECKED", "01:00:00", None, None),
    ]
    schema = "log_date date, symbol string, check_no int, status string, check_time string, issues string, depth string"
    pivot = logs.pivot_log(spark.createDataFrame(rows, schema))
    got = {r.symbol: [tuple(c) for c in r.checks] for r in pivot.collect()}
    assert got["A_USDT"] == [(1, "CHECKED", "01:00:00", None), (3, "WARNING", "03:00:00", "A1:CRITICAL")]
    assert got["B_USDT"] == [(1, "CHECKED", "01:00:00", None), (3, None, None, None)]
    files = csv_files(logs.wide_csv_lines(pivot, newest_first=True)).withColumn("path", F.lit("x.csv"))
    back = {(r.symbol, r.check_no): r.status for r in scan_wide_logs(files).collect()}
    assert back == {("A_USDT", 1): "CHECKED", ("A_USDT", 3): "WARNING", ("B_USDT", 1): "CHECKED", ("B_USDT", 3): None}


@pytest.mark.parametrize(
    "record, symbol, kind, notes",
    [
        (",X_USDT,SCRAPE_FAILED,,,,why", "X_USDT", "SCRAPE_FAILED", "why"),
        ("2025-03-01 10:00:00,,WARNING_ENTERED,1.5,,W,", None, "WARNING_ENTERED", None),
        ('2025-03-01 10:00:00,X_USDT,WARNING_CLEARED,,,,"a, ""b"""', "X_USDT", "WARNING_CLEARED", 'a, "b"'),
    ],
)
def test_event_records_with_empty_fields(spark, record, symbol, kind, notes):
    body = f"timestamp,symbol,event_type,spread,diff,status,notes\r\n{record}\r\n"
    row = parse_event_files(spark.createDataFrame([("e.csv", body)], "path string, body string")).first()
    assert (row.symbol, row.event_type, row.notes) == (symbol, kind, notes)
    assert (row.timestamp is None) == record.startswith(",")


def stored(**values) -> str:
    return json.dumps({"X_USDT": {"consecutive": 0, "start_time": None, "last_mid_price": None, "stale_ob_count": 0} | values})


def test_resume_uses_the_latest_file_even_if_it_lists_no_market(spark, scratch_dir):
    save_captures(spark, scratch_dir, [("X_USDT", at(h), BOOK) for h in (1, 3, 5)])
    schema = "path string, saved_at timestamp, body string"
    save(spark, scratch_dir, "roster_files", [("m.json", at(0), '[["X_USDT", 1.0]]')], schema)
    save(spark, scratch_dir, "state_files", [("a.json", at(2), stored(consecutive=4)), ("b.json", at(4), "{}")], schema)
    rows = {r.check_ts: r for r in state.health_check_resumed(spark, scratch_dir).collect()}
    assert set(rows) == {at(5)} and rows[at(5)].strikes == 1
    # The older file by name: its four strikes go on, and their unknown start stays unknown.
    rows = {r.check_ts: r for r in state.health_check_resumed(spark, scratch_dir, "a.json").collect()}
    assert {ts: (r.strikes, r.streak_start) for ts, r in rows.items()} == {at(3): (5, None), at(5): (6, None)}


def test_book_rules_need_no_roster_and_take_their_limits(spark, scratch_dir):
    save_captures(spark, scratch_dir, [("X_USDT", at(1), BOOK)])
    assert books.crossed_books(spark, scratch_dir).count() == books.one_sided_books(spark, scratch_dir).count() == 0
    assert books.shallow_books(spark, scratch_dir).count() == 1
    assert books.shallow_books(spark, scratch_dir, min_layers=1).count() == 0
    assert books.thin_books(spark, scratch_dir).count() == 1
    assert books.thin_books(spark, scratch_dir, threshold=10.0).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark):
    rows = [(1, "X_USDT", at(1), 2.0, 3.0, "buy", at(1)), (1, "X_USDT", at(1), 2.0, 3.0, "buy", at(2))]
    schema = "trade_id long, symbol string, ts timestamp, price double, amount double, side string, received_at timestamp"
    feed = spark.createDataFrame(rows, schema)

    def results():
        hour = tr.hourly_volume(feed).select(F.unix_micros("hour_start"), "trade_count").first()
        return tuple(hour), feed.select(local_iso_text(F.col("ts")), reports.utc_text(F.col("ts"))).first()

    expected = results()
    assert expected[1][0] == "2025-03-01T02:00:00.000000+01:00"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rejected_rosters_and_warning_markets(spark, scratch_dir):
    versions = [("m.json", at(0), '[["X_USDT", 1.0]]'), ("m.json", at(1), '[["X_USDT", 1.0'), ("m.json", at(2), '[["X_USDT"]]')]
    save(spark, scratch_dir, "roster_files", versions, "path string, saved_at timestamp, body string")
    rejected = {(r.saved_at, r.reason) for r in markets.rejected_rosters(spark, scratch_dir).collect()}
    assert rejected == {(at(1), "not a JSON list"), (at(2), "entry is not [symbol, number or null]")}
    save(spark, scratch_dir, "checks", [(at(3), at(3))], "check_ts timestamp, started_at timestamp")
    save_captures(spark, scratch_dir, [("X_USDT", at(3), BOOK), ("Y_USDT", at(3), None)])
    save(spark, scratch_dir, "log_files", [], "path string, log_date date, body string")
    warned = reports.warning_markets(spark, scratch_dir).collect()
    assert [(r.log_date, r.symbol, r.issues) for r in warned] == [(DAY.date(), "X_USDT", "A2:HIGH|A4:MEDIUM")]
