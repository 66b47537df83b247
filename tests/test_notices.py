"""Notices about lasting trouble against a plain walk through each market's checks."""

from __future__ import annotations

import datetime as dt

import pytest

from bookpulse.plans import books, reports


@pytest.mark.parametrize("threshold, cooldown", [(3, 30), (2, 200), (1, 100_000)])
def test_notices_follow_streaks(spark, data_root, threshold, cooldown):
    folder = f"{data_root}/odd"
    rows = books.strike_streaks(spark, folder).orderBy("symbol", "check_ts").collect()
    expected, last, number = {}, None, 0
    for row in rows:
        if row.strikes <= 1:  # a clean check, or a new streak
            last, number = None, 0
        if row.strikes >= threshold and (last is None or row.check_ts - last >= dt.timedelta(minutes=cooldown)):
            last, number = row.check_ts, number + 1
            expected[row.symbol, row.check_ts] = (number, row.strikes, row.streak_start)
    got = reports.alert_notices(spark, folder, threshold, cooldown).collect()
    assert {(r.symbol, r.check_ts): (r.notice_no, r.strikes, r.streak_start) for r in got} == expected
    assert len(got) == len(expected) > 0
    for row in got:
        assert row.symbol in row.message and row.actionable in row.message and row.depth_125_text in row.message


def test_digest_blocks_have_the_facts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    digest = reports.warning_digest(spark, folder).where("warnings > 0").first()
    rows = books.health_check_history(spark, folder).where("status = 'Warning'").collect()
    for row in (r for r in rows if r.check_ts == digest.check_ts):
        assert f"{row.ask_layers} ask and {row.bid_layers} bid levels, depth {row.depth_125_text} / {row.depth_150_text}" in digest.message
