"""Histories cut into slices, the lasting table of measured books, and roster listings."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bookpulse.operators.history import with_history
from bookpulse.operators.snapshots import attempt_books, with_targets
from bookpulse.plans import books, markets
from bookpulse.sources.roster import roster_versions
from bookpulse.sources.tables import Tables

START = dt.datetime(2025, 3, 1)
STATE = ["symbol", "check_ts", "prev_price", "change_pct", "stale_ob_count", "stale_fired", "strikes", "streak_start"]


def random_checks(chance: random.Random) -> list[tuple]:
    """Checks of three markets with few different prices and tops, so runs are long and cross many cuts."""
    rows = []
    for symbol in ("A_USDT", "B_USDT", "C_USDT"):
        for hour in range(chance.randint(1, 120)):
            top = chance.choice([1.0, 1.0, 1.0, 1.0, 2.0, None])
            at = START + dt.timedelta(hours=hour)
            rows.append((symbol, at, at, chance.choice([1.0, 1.0, 2.0, None]), top, 1.0, 1.0, 1.0, chance.random() < 0.8))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_cuts_do_not_matter(spark, seed):
    chance = random.Random(seed)
    columns = "symbol string, check_ts timestamp, captured_at timestamp, display_price double, ba_p double, ba_a double, bb_p double, bb_a double, bad boolean"
    checks = spark.createDataFrame(random_checks(chance), columns)
    seeds = spark.createDataFrame(
        [("A_USDT", START - dt.timedelta(hours=3), 2.0, 1.0, 1.0, 1.0, 1.0, True, True, 2, 7, START - dt.timedelta(days=9))],
        "symbol string, check_ts timestamp, display_price double, ba_p double, ba_a double, bb_p double, bb_a double, "
        "bad boolean, _seed boolean, _stale_base long, _strike_base long, _streak_from timestamp",
    )
    resumed = checks.withColumn("_seed", F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    for df in (checks, resumed):
        whole = with_history(df, slice_seconds=None).select(*STATE).collect()
        cut = with_history(df, slice_seconds=chance.randint(1, 40) * 3600 + 7).select(*STATE).collect()
        assert len(whole) == df.count()
        assert set(map(tuple, whole)) == set(map(tuple, cut))


def test_targets_equal_the_roster_at_each_run(spark, data_root):
    for folder in ("sf0.001", "odd"):
        t = Tables(spark, f"{data_root}/{folder}")
        seen = attempt_books(t.captures).select("symbol", "check_ts").distinct()
        listed = markets.rosters_at(t.checks, t.roster_files).select("symbol", "check_ts", "path", "roster_pos", "target_spread")
        expected = seen.join(listed, ["symbol", "check_ts"], "left").collect()
        got = with_targets(seen, t.roster_files).select("symbol", "check_ts", "roster_path", "roster_pos", "target_spread").collect()
        assert len(got) == len(expected)
        assert set(map(tuple, got)) == set(map(tuple, expected))


def test_very_long_strings_in_a_roster(spark):
    name = "é" + "x" * 1_000_000
    bodies = {"long": f'[["{name}", 0.5]]', "escaped": '[["' + "\\\\n" * 100_000 + '", null]]', "bad": f'[["{name}", "0.5"]]'}
    files = spark.createDataFrame([(path, START, body) for path, body in bodies.items()], "path string, saved_at timestamp, body string")
    assert {row.path: row.ok for row in roster_versions(files).collect()} == {"long": True, "escaped": True, "bad": False}
