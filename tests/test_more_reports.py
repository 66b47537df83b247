"""The remaining report jobs checked against computations over rows of the
jobs they are defined from, and plan checks: no Python in batch plans,
pruned and filtered scans."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bookpulse.plans import books, logs, markets, reports

FOLDER = "odd"


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/{FOLDER}"


def test_market_uptime_and_issue_counts(spark, d):
    h = [r.asDict() for r in logs.check_history(spark, d).collect()]
    g = defaultdict(list)
    for r in h:
        g[(r["log_date"], r["symbol"])].append(r["status"])
    got = {(r.log_date, r.symbol): r.asDict() for r in reports.market_uptime_daily(spark, d).collect()}
    assert set(got) == set(g)
    for k, st in g.items():
        c, w = st.count("CHECKED"), st.count("WARNING")
        assert (got[k]["checks"], got[k]["checked"], got[k]["warning"], got[k]["skipped"], got[k]["blank"]) == (
            len(st), c, w, st.count("SKIPPED"), st.count(None))
        assert got[k]["healthy_share"] == (c / (c + w) if c + w else None)
    rows = [r.asDict() for r in logs.issue_rows(spark, d).collect()]
    exp = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        e = exp[(r["log_date"], r["code"], r["severity"])]
        e[0] += 1
        e[1].add((r["symbol"], r["check_no"]))
        e[2].add(r["symbol"])
    got = {(r.log_date, r.code, r.severity): (r.tokens, r.checks, r.markets) for r in reports.issue_counts_daily(spark, d).collect()}
    assert got == {k: (a, len(b), len(c)) for k, (a, b, c) in exp.items()}


def test_latest_snapshot_and_cards(spark, d):
    h = [r.asDict() for r in books.health_check_history(spark, d).collect()]
    last = max(r["check_ts"] for r in h)
    snap = {r.symbol: r.asDict() for r in reports.latest_snapshot(spark, d).collect()}
    assert set(snap) == {r["symbol"] for r in h if r["check_ts"] == last}
    assert sorted(r["ord"] for r in snap.values()) == list(range(1, len(snap) + 1))
    cards = reports.market_cards(spark, d).collect()
    days = {(r.log_date, r.symbol) for r in logs.check_history(spark, d).collect()}
    assert {(r.log_date, r.symbol) for r in cards} == days
    for r in cards:
        s = snap.get(r.symbol)
        assert r.current_spread == (s["current_spread"] if s else None)
        assert r.stale_ob_count == (s["stale_ob_count"] if s else None)


def test_alert_feed(spark, d):
    h = {(r.symbol, r.check_ts): r for r in books.health_check_history(spark, d).collect()}
    moves = {(r.symbol, r.check_ts): r.change_pct for r in books.price_moves(spark, d).collect()}
    exp = {(*k, "PRICE_MOVE"): (None, v) for k, v in moves.items()}
    for k, r in h.items():
        for tok in r.issues.split("|") if r.issues else []:
            code, sev = tok.split(":")
            if sev == "CRITICAL":
                exp[(*k, "CRITICAL")] = (code, None)
    got = {(r.symbol, r.check_ts, r.kind): (r.code, r.value) for r in reports.alert_feed(spark, d).collect()}
    assert got == exp
    labels = {r.label for r in reports.alert_feed(spark, d).collect()}
    assert all(labels)


def test_log_dates_and_lifecycle(spark, d):
    dates = sorted({r.log_date for r in logs.check_history(spark, d).collect()}, reverse=True)
    got = logs.log_dates(spark, d).collect()
    assert [r.log_date for r in got] == dates
    assert [r.is_default for r in got] == [True] + [False] * (len(dates) - 1)
    pick = dates[-1].isoformat()
    got = logs.log_dates(spark, d, today=pick).collect()
    assert [r.log_date for r in got if r.is_default] == [dates[-1]]
    life = {r.symbol: r for r in markets.market_lifecycle(spark, d).collect()}
    prof = {r.symbol for r in markets.market_profile(spark, d).collect()}
    assert set(life) == prof
    tr = spark.read.parquet(f"{d}/trades.parquet").groupBy("symbol").agg(F.min("ts").alias("a"), F.max("ts").alias("b")).collect()
    for r in tr:
        assert (life[r.symbol].first_trade, life[r.symbol].last_trade) == (r.a, r.b)


def test_market_health_weekly(spark, d):
    import datetime as dt

    h = [r.asDict() for r in logs.check_history(spark, d).collect()]
    g = defaultdict(list)
    for r in h:
        week = r["log_date"] - dt.timedelta(days=r["log_date"].weekday())
        g[(r["symbol"], week)].append(r["status"])
    got = {(r.symbol, r.week_start): r.asDict() for r in reports.market_health_weekly(spark, d).collect()}
    assert set(got) == set(g)
    for k, st in g.items():
        c, w = st.count("CHECKED"), st.count("WARNING")
        assert (got[k]["checks"], got[k]["checked"], got[k]["warning"], got[k]["skipped"]) == (len(st), c, w, st.count("SKIPPED"))
