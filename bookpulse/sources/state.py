"""Saved per-market state files.

A state file is one JSON object keyed by symbol; each value holds the
market's strike streak (``consecutive`` and ``start_time``), the last
displayed price, the stale counter and the last top of book. Files are read
into typed rows with ``from_json`` and written back by collecting the (small,
one-row-per-market) state into one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import local_date, local_time_text

STATE_SCHEMA = (
    "map<string, struct<consecutive: bigint, last_alert: string, start_time: string, "
    "last_mid_price: double, stale_ob_count: bigint, "
    "last_ob_snapshot: struct<ba_p: double, ba_a: double, bb_p: double, bb_a: double>>>"
)
STATE_COLUMNS = [
    "consecutive",
    "start_time",
    "last_mid_price",
    "stale_ob_count",
    "ba_p",
    "ba_a",
    "bb_p",
    "bb_a",
]


def parse_state_files(state_files: DataFrame) -> DataFrame:
    """One row per (path, symbol) of every state file."""
    m = state_files.select("path", "saved_at", F.from_json("body", STATE_SCHEMA).alias("_m"))
    e = m.select("path", "saved_at", F.explode("_m").alias("symbol", "s"))
    return e.select(
        "path",
        "saved_at",
        "symbol",
        F.col("s.consecutive").alias("consecutive"),
        F.col("s.start_time").try_cast("timestamp").alias("start_time"),
        F.col("s.last_mid_price").alias("last_mid_price"),
        F.col("s.stale_ob_count").alias("stale_ob_count"),
        F.col("s.last_ob_snapshot.ba_p").alias("ba_p"),
        F.col("s.last_ob_snapshot.ba_a").alias("ba_a"),
        F.col("s.last_ob_snapshot.bb_p").alias("bb_p"),
        F.col("s.last_ob_snapshot.bb_a").alias("bb_a"),
    )


def local_iso_text(ts: Column, cfg: HealthConfig = DEFAULT) -> Column:
    """ISO text of ``ts`` in the desks' local clock, with its fixed offset."""
    sign = "+" if cfg.offset_seconds >= 0 else "-"
    a = abs(cfg.offset_seconds)
    offset = f"{sign}{a // 3600:02d}:{(a % 3600) // 60:02d}"
    micros = F.lpad(F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")
    day, time = local_date(ts, cfg.offset_seconds).cast("string"), local_time_text(ts, cfg.offset_seconds)
    return F.concat(day, F.lit("T"), time, F.lit("."), micros, F.lit(offset))


def state_document(state: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One row holding the JSON object keyed by symbol, as a state file stores it.

    ``state`` has one row per market (the final state), so the collected
    object grows with the number of markets, not with history.
    """
    value = F.struct(
        F.col("consecutive"),
        F.lit(None).cast("string").alias("last_alert"),
        local_iso_text(F.col("start_time"), cfg).alias("start_time"),
        F.col("last_mid_price"),
        F.col("stale_ob_count"),
        F.when(
            F.col("ba_p").isNotNull(),
            F.struct("ba_p", "ba_a", "bb_p", "bb_a"),
        ).alias("last_ob_snapshot"),
    )
    entries = state.select(F.struct(F.col("symbol").alias("key"), value.alias("value")).alias("e"))
    return entries.agg(
        F.to_json(
            F.map_from_entries(F.array_sort(F.collect_list("e"))), {"ignoreNullFields": "false"}
        ).alias("body")
    )
