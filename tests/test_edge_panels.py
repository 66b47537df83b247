"""Hand-built capture panels with awkward content, compared with the
plain-Python rules model. All panels, markets and rosters here are made up
for the test."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row

from bookpulse.operators.snapshots import  valid_captures
from bookpulse.sources.captures import book_headers

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def book(asks, bids, spread="(+0.50%)", price="100", extra=()):
    lines = ["Price Amount Total", *asks, *extra, price, "Spread", f"1 {spread}", *bids]
    return "\n".join(lines)


def deep(n, start, step, amount="1"):
    return [f"{start + i * step} {amount} 0" for i in range(n)]


PANELS = {
    # A normal deep book.
    "A_USDT": book(deep(12, 112, -1), deep(12, 99, -1)),
    # Crossed: best bid above best ask.
    "B_USDT": book(deep(10, 110, -1), deep(10, 105, -1)),
    # One-sided: no bids at all.
    "C_USDT": book(deep(12, 112, -1), []),
    # Empty on both sides.
    "D_USDT": book([], []),
    # Number grammar: commas, K/k/M/m suffixes, tiny prices, '--' and junk lines.
    "E_NGN": book(
        ["1,250.5 2k 0", "1,240 0.0{3}5 0", "1,230 1.5M --", "-- -- --", "abc 1d --", "1,220 1,000 0", "", "1,210 3m 0",
         "1,200 10 0", "1,190 10 0", "1,180 10 0", "1,170 10 0", "1,160 10 0"],
        ["1,100 nan 0", "1,090 inf 0", "1,080 1e5 0", "1,070 +5 0", "1,060 .5 0", "1,050 5. 0", "1,040 1 0",
         "1,030 1 0", "1,020 1 0", "1,010 1 0", "1,000 1 0", "990 1 0"],
        spread="(-0.25%)", price="1,150",
    ),
    # Null-priced levels inside the best ten of each side, and a second price line.
    "F_GHS": book(["-- 5 0", *deep(11, 20.9, -0.1)], ["-- 7 0", *deep(11, 19.0, -0.1)], extra=("19.95",), price="abc"),
    # Equal in-band depth on both sides: ties go to asks.
    "G_USDT": book(deep(10, 101, 0.0, amount="99"), deep(10, 99, 0.0, amount="101"), spread="(+1.00%)"),
    # Every price reads as zero: mid is 0 and the DWS is NaN (not poor).
    "Y_USDT": book(["0.0000 1 0"] * 10, ["0.0000 2 0"] * 10),
    # Best prices of opposite sign: mid is 0 and the DWS is infinite (poor).
    "Z_USDT": book(["5 1 0"] * 10, ["-5 1 0"] * 10),
    # Shallow with a wide spread and a zero spread line before the real one.
    "H_USDT": book(deep(3, 103, -1), deep(3, 97, -1), spread="(+9.99%)", extra=("0 (+0.00%)",)),
}


def _captures(spark):
    rows = []
    for i, (sym, text) in enumerate(sorted(PANELS.items())):
        for k in range(3):
            ts = T0 + dt.timedelta(hours=k)
            rows.append(Row(symbol=sym, check_ts=ts, attempt=1, captured_at=ts - dt.timedelta(minutes=1), book_text=text, tape_text=None))
    # A market whose first attempt lacks a spread line and whose second is usable.
    ts = T0
    rows.append(Row(symbol="R_USDT", check_ts=ts, attempt=1, captured_at=ts, book_text="Price Amount Total\n1 1 1", tape_text=None))
    rows.append(Row(symbol="R_USDT", check_ts=ts, attempt=2, captured_at=ts, book_text=PANELS["A_USDT"], tape_text=None))
    # A repeated row and a null panel.
    rows.append(rows[-1])
    rows.append(Row(symbol="S_USDT", check_ts=ts, attempt=1, captured_at=ts, book_text=None, tape_text=None))
    # Both sides present but no priced ask: unusable.
    rows.append(Row(symbol="U_USDT", check_ts=ts, attempt=1, captured_at=ts, book_text=book(["-- 1 0"], deep(10, 99, -1)), tape_text=None))
    schema = "symbol string, check_ts timestamp, attempt int, captured_at timestamp, book_text string, tape_text string"
    return spark.createDataFrame(rows, schema)


ROSTER = '[["A_USDT", 0.5], ["B_USDT", 0.5], ["E_NGN", 0.1], ["G_USDT", null], ["H_USDT", 0.0], ["F_GHS", 1.0]]'


def _roster(spark):
    return spark.createDataFrame([Row(path="desk/a.json", saved_at=T0 - dt.timedelta(days=1), body=ROSTER)])


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return (math.isinf(a) and a == b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def test_hostile_numbers_do_not_fail_the_job(spark):
    from pyspark.sql import functions as F

    from bookpulse.functions.numbers import book_number, round_to_decimal
    from bookpulse.operators.tape import tape_rows, with_tape

    # Made-up hostile tokens: huge zero counts, huge hours, huge products.
    toks = ["0.0{99999999999}5", "0.0{500}5", "0.0{2}5", "12K", "1,5m"]
    got = [r.v for r in spark.createDataFrame([(t,) for t in toks], "t string").select(book_number(F.col("t")).alias("v")).collect()]
    assert got == [0.0, 0.0, 0.005, 12000.0, 15_000_000.0]
    text = "99999 99999999999999999999999 10:00:00\n1 1 999999999:00:00\n1 1 9:00:00"
    df = spark.createDataFrame(
        [("X_USDT", dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 12), text)],
        "symbol string, check_ts timestamp, captured_at timestamp, tape_text string",
    )
    rows = tape_rows(with_tape(df), todays_only=False).orderBy("line_no").collect()
    assert [(r.line_no, r.secs) for r in rows] == [(0, 36000), (2, 32400)]
    assert rows[0].value is None and rows[1].value == 1
    assert spark.range(1).select(round_to_decimal(F.lit(1e40), 2).alias("v")).first().v is None
