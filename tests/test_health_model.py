"""The capture-to-health jobs compared with a plain-Python model of their
rules, over whole small tables (including the table with nulls, repeated
rows and repeated keys)."""

from __future__ import annotations

import math

import pytest

from bookpulse.plans import books

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _inputs(spark, folder):
    caps = [r.asDict() for r in spark.read.parquet(f"{folder}/captures.parquet").collect()]
    rost = [r.asDict() for r in spark.read.parquet(f"{folder}/roster_files.parquet").collect()]
    return caps, rost


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _assert_rows(actual: dict, expected: dict, fields: list[str]):
    assert set(actual) == set(expected)
    bad = []
    for k, e in expected.items():
        a = actual[k]
        for f in fields:
            if not _close(a[f], e[f]):
                bad.append((k, f, a[f], e[f]))
    assert not bad, bad[:10]


def test_tape_book_grammar_option(spark):
    from pyspark.sql import functions as F

    from bookpulse.config import HealthConfig
    from bookpulse.operators.tape import tape_rows, with_tape

    # Made-up tape lines for the test, newest first.
    text = "Price Amount Time\n0.0{5}422 1.5K 10:00:02\n1,234 2 10:00:01\n5M 0.1 10:00:00"
    df = spark.createDataFrame(
        [("X_USDT", "2025-01-01 12:00:00", "2025-01-01 12:00:00", text)], "symbol string, check_ts string, captured_at string, tape_text string"
    ).select("symbol", F.col("check_ts").cast("timestamp"), F.col("captured_at").cast("timestamp"), "tape_text")
    plain = [(r.price, r.amount) for r in tape_rows(with_tape(df), todays_only=False).orderBy("line_no").collect()]
    assert plain == [(1234.0, 2.0)]
    cfg = HealthConfig(tape_book_grammar=True)
    book = [(r.price, r.amount) for r in tape_rows(with_tape(df, cfg), todays_only=False, cfg=cfg).orderBy("line_no").collect()]
    assert book == [(0.00000422, 1500.0), (1234.0, 2.0), (5_000_000.0, 0.1)]
