"""Trade-feed jobs: deduplication, hourly volume, spikes and audits.

The feed repeats about 1% of trades (same trade_id, later receipt) and
delivers some hours late. Deduplication keeps the earliest received copy of
each trade_id with one shuffle by trade_id; later aggregates by market run
partial aggregation before their shuffle, so a market holding a large share
of all trades does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import hour_start, local_date
from bookpulse.operators.markets import currency_sign, spike_threshold
from bookpulse.operators.tape import trade_value

TRADE_FIELDS = ["symbol", "ts", "price", "amount", "side"]
# Relative rank error of approximate quantiles: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def dedupe_trades(trades: DataFrame, fields: list[str] = TRADE_FIELDS) -> DataFrame:
    """One row per trade_id: the fields of its earliest received copy, with value.

    Only ``fields`` (plus price and amount for the value) are carried, so a
    job that needs fewer columns reads fewer from storage. The shuffle is by
    trade id, which spreads evenly however skewed the markets are.
    """
    carry = list(dict.fromkeys([*fields, "price", "amount"]))
    receipt = F.row_number().over(Window.partitionBy("trade_id").orderBy("received_at"))
    first = trades.select("trade_id", *carry, "received_at", receipt.alias("_receipt")).where("_receipt = 1")
    return first.select(
        "trade_id", *carry, trade_value(F.col("price"), F.col("amount")).alias("value"), "received_at"
    )


def hourly_volume(trades: DataFrame) -> DataFrame:
    """Trade count and exact traded value per market and clock hour."""
    d = dedupe_trades(trades, ["symbol", "ts"])
    return d.groupBy("symbol", hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count("*").alias("trade_count"),
        F.sum("value").cast("decimal(38,2)").alias("total_value"),
    )


def spikes(hourly: DataFrame) -> DataFrame:
    """Hours whose value reaches the market's threshold (null thresholds never do)."""
    th = spike_threshold(F.col("symbol"))
    return (
        hourly.withColumn("spike_threshold", th)
        .filter(F.col("total_value") >= F.col("spike_threshold"))
        .withColumn("currency", currency_sign(F.col("symbol")))
    )


def trade_spikes(trades: DataFrame) -> DataFrame:
    return spikes(hourly_volume(trades)).select(
        "symbol", "hour_start", "trade_count", "total_value", "spike_threshold", "currency"
    )


def market_volume_daily(trades: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Daily (local date) traded value per market, split by side."""
    d = dedupe_trades(trades, ["symbol", "ts", "side"])
    zero = F.lit(0).cast("decimal(38,2)")
    return d.groupBy("symbol", local_date(F.col("ts"), cfg.offset_seconds).alias("trade_date")).agg(
        F.count("*").alias("trade_count"),
        F.sum("value").cast("decimal(38,2)").alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("value"))).cast("decimal(38,2)"), zero).alias("buy_value"),
        F.coalesce(F.sum(F.when(F.col("side") == "sell", F.col("value"))).cast("decimal(38,2)"), zero).alias("sell_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def spike_summary_daily(trades: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    s = trade_spikes(trades)
    return s.groupBy("symbol", local_date(F.col("hour_start"), cfg.offset_seconds).alias("spike_date")).agg(
        F.count("*").alias("spiked_hours"),
        F.max("total_value").alias("max_value"),
        F.min("hour_start").alias("first_hour"),
    )


def late_trade_audit(trades: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Deduplicated trades received more than ``max_delay_seconds`` after their time."""
    d = dedupe_trades(trades, ["symbol", "ts"])
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1_000_000.0
    return d.select("trade_id", "symbol", "ts", "received_at", delay.alias("delay_seconds")).filter(
        F.col("delay_seconds") > max_delay_seconds
    )


def duplicate_trade_audit(trades: DataFrame) -> DataFrame:
    """Trade ids delivered more than once, and whether the copies disagree."""
    fields = F.struct(*TRADE_FIELDS)
    g = trades.groupBy("trade_id").agg(
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min(fields).alias("_lo"),
        F.max(fields).alias("_hi"),
    )
    return g.filter(F.col("copies") > 1).select(
        "trade_id",
        "copies",
        "first_received",
        "last_received",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def hourly_value_quantiles_approx(trades: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly value per market."""
    h = hourly_volume(trades)
    q = F.percentile_approx(F.col("total_value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = h.groupBy("symbol").agg(F.count("*").alias("hours"), q.alias("_q"))
    return g.select(
        "symbol", "hours", *[F.get("_q", i).alias(c) for i, c in enumerate(["p50", "p90", "p99"])]
    )
