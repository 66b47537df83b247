"""From raw captures to one measured book per market and successful check.

Per capture row (no shuffle): parse the book panel, compute the book
metrics and decide whether the attempt is usable. Each attempt is then
reduced to compact flags and metrics (panel text is dropped), and one
aggregation per (symbol, check_ts) keeps the first usable attempt. Partial
aggregation runs before its shuffle, so copies of a capture collapse where
they are stored and a group of copies never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.arrays import built_once
from bookpulse.operators.book import usable_book, with_book_metrics
from bookpulse.sources.captures import parse_book
from bookpulse.sources.roster import roster_intervals

METRIC_COLUMNS = [
    "spread_pct",
    "display_price",
    "ask_layers",
    "bid_layers",
    "best_ask",
    "best_bid",
    "mid",
    "depth_125",
    "depth_150",
    "bid_depth_125",
    "ask_depth_125",
    "dws",
    "dws_poor",
    "imbalance_ratio",
    "heavier_side",
    "ba_p",
    "ba_a",
    "bb_p",
    "bb_a",
]

#: What is kept of a measured attempt.
MEASURED_COLUMNS = ["symbol", "check_ts", "attempt", "captured_at", "has_book", "usable", *METRIC_COLUMNS]


def attempt_books(captures: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Every capture row with its parsed book, metrics and usability.

    Attempts that were measured before (``MEASURED_COLUMNS``) stay as they are.
    """
    if "usable" in captures.columns:
        return captures
    parsed = built_once("parse_book", lambda: parse_book(F.col("book_text")))
    p = captures.select("*", parsed.alias("_b"))
    p = p.select(
        *[c for c in captures.columns], F.col("_b.spread_pct"), F.col("_b.display_price"), F.col("_b.levels")
    )
    p = with_book_metrics(p, cfg)
    return p.withColumns(
        {"usable": F.coalesce(usable_book(p), F.lit(False)), "has_book": F.col("book_text").isNotNull()}
    )


def choose_attempts(attempts: DataFrame, carry: list[str]) -> DataFrame:
    """One row per (symbol, check_ts): the first usable attempt and what it carries.

    Columns: symbol, check_ts, attempt (null if none usable), ok, attempts
    (distinct attempt numbers stored), reason (why a run failed), then the
    ``carry`` columns of the chosen attempt (null when none).
    """
    usable_attempt = F.when(F.col("usable"), F.col("attempt"))
    agg = attempts.groupBy("symbol", "check_ts").agg(
        F.min_by(F.struct(*[F.col(c) for c in carry]), usable_attempt).alias("_c"),
        F.min(usable_attempt).alias("attempt"),
        F.size(F.collect_set("attempt")).cast("long").alias("attempts"),
        F.max("has_book").alias("_any_book"),
        F.max(F.col("spread_pct").isNotNull()).alias("_any_spread"),
    )
    reason = (
        F.when(F.col("attempt").isNotNull(), F.lit(None).cast("string"))
        .when(~F.col("_any_book"), F.lit("no book panel"))
        .when(~F.col("_any_spread"), F.lit("no spread line"))
        .otherwise(F.lit("a side without priced levels"))
    )
    return agg.select(
        "symbol",
        "check_ts",
        "attempt",
        F.col("attempt").isNotNull().alias("ok"),
        "attempts",
        reason.alias("reason"),
        *[F.col("_c")[c].alias(c) for c in carry],
    )


def valid_captures(captures: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per market and run, the first attempt with a usable book."""
    attempts = attempt_books(captures, cfg).select("symbol", "check_ts", "attempt", "captured_at", "has_book", "spread_pct", "usable")
    c = choose_attempts(attempts, ["captured_at"])
    return c.select("symbol", "check_ts", "attempt", "captured_at", "ok", "attempts")


def quarantined_captures(captures: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """(symbol, check_ts) pairs with no usable attempt, and why."""
    attempts = attempt_books(captures, cfg).select("symbol", "check_ts", "attempt", "has_book", "spread_pct", "usable")
    return choose_attempts(attempts, []).filter(~F.col("ok")).select("symbol", "check_ts", "attempts", "reason")


def snapshots(captures: DataFrame, cfg: HealthConfig = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Measured books of successful checks, one row per (symbol, check_ts).

    ``extra`` names further columns of the chosen attempt to keep
    (``levels`` for the level table, ``tape_text`` for trade jobs).
    """
    carry = ["captured_at", *METRIC_COLUMNS, *extra]
    # The choice is a grouped aggregate with map-side partial aggregation, so
    # repeated copies of a capture collapse before any shuffle, however many
    # there are; only one compact row per (symbol, check_ts) moves.
    attempts = attempt_books(captures, cfg).select("symbol", "check_ts", "attempt", "has_book", "usable", *carry)
    return choose_attempts(attempts, carry).filter("ok").drop("ok", "reason")


def targets_by_market(roster_files: DataFrame) -> DataFrame:
    """What each market was listed as, and when: one row per symbol with the array ``listings``.

    Versions that leave a market's place and target as they were count as one
    listing, so the array grows with the changes made, not with the versions saved.
    """
    w = Window.partitionBy("path", "symbol").orderBy("valid_from")
    unchanged = (
        (F.lag("valid_to").over(w) == F.col("valid_from"))
        & (F.lag("roster_pos").over(w) == F.col("roster_pos"))
        & F.lag("target_spread").over(w).eqNullSafe(F.col("target_spread"))
    )
    changes = roster_intervals(roster_files).withColumn("_new", (~F.coalesce(unchanged, F.lit(False))).cast("int"))
    listings = (
        changes.withColumn("_nth", F.sum("_new").over(w))
        .groupBy("path", "symbol", "_nth", "roster_pos", "target_spread")
        .agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"))
    )
    columns = ("path", "roster_pos", "target_spread", "valid_from", "valid_to")
    return listings.groupBy("symbol").agg(F.collect_list(F.struct(*columns)).alias("listings"))


def with_targets(df: DataFrame, roster_files: DataFrame, ts_col: str = "check_ts") -> DataFrame:
    """Attach target_spread, monitor_only, roster path and position at ``ts_col``.

    Each book meets the one row of its market and takes the listing in effect
    from it. A market listed by several files takes its first entry in roster
    order; a market not listed is monitor-only with null target.
    """
    now = F.col(ts_col)
    in_effect = F.filter("listings", lambda v: (v["valid_from"] <= now) & (v["valid_to"].isNull() | (now < v["valid_to"])))
    columns = ("path", "roster_pos", "target_spread")
    first = F.array_min(F.transform(in_effect, lambda v: F.struct(*(v[c].alias(c) for c in columns))))
    return (
        df.join(targets_by_market(roster_files), "symbol", "left")
        .withColumn("_listed", first)
        .withColumns(
            {
                "roster_path": F.col("_listed.path"),
                "roster_pos": F.col("_listed.roster_pos"),
                "target_spread": F.col("_listed.target_spread"),
                "monitor_only": F.col("_listed.target_spread").isNull(),
            }
        )
        .drop("listings", "_listed")
    )
