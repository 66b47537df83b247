"""Price candles kept up to date by the trade feed.

Each trigger adds up its new trades by minute. What it writes for a minute is
a part of the candle that merges with other parts in any order, so a late
trade corrects its minute, hour and day without anything being rewritten. Wider
candles are made of the minutes' parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import hour_start, local_day_start_utc
from bookpulse.streaming.storage import read_parquet_or_empty

PART_SCHEMA = (
    "symbol string, start_ts timestamp, first struct<ts:timestamp,trade_id:bigint,price:double>, "
    "last struct<ts:timestamp,trade_id:bigint,price:double>, high double, low double, trade_count bigint, "
    "amount double, total_value decimal(38,2)"
)


def minute_parts(trades: DataFrame) -> DataFrame:
    """The part that some trades have in the candle of each minute."""
    trade = F.struct("ts", "trade_id", "price")  # trades at the same time go by their number
    return trades.groupBy("symbol", F.date_trunc("minute", "ts").alias("start_ts")).agg(
        F.min(trade).alias("first"),
        F.max(trade).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count("*").alias("trade_count"),
        F.sum("amount").alias("amount"),
        F.sum("value").cast("decimal(38,2)").alias("total_value"),
    )


def write_minutes(trades: DataFrame, batch_id: int, path: str) -> None:
    """Write the parts of a trigger's new trades; a replayed trigger replaces its own."""
    minute_parts(trades).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def candles(parts: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Candles of a minute, an hour and a local day (``width`` 1m, 1h, 1d) from the parts of minutes."""
    at = F.col("start_ts")

    def wide(width: str, start: Column) -> Column:
        return F.struct(F.lit(width).alias("width"), start.alias("start"))

    widths = F.array(wide("1m", at), wide("1h", hour_start(at)), wide("1d", local_day_start_utc(at, cfg.offset_seconds)))
    return (
        parts.select("*", F.inline(widths))
        .groupBy("symbol", "width", F.col("start").alias("start_ts"))
        .agg(
            F.min("first")["price"].alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("last")["price"].alias("close"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("amount").alias("amount"),
            F.sum("total_value").cast("decimal(38,2)").alias("total_value"),
        )
    )


def read_candles(spark: SparkSession, path: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """All candles of the parts written so far."""
    return candles(read_parquet_or_empty(spark, path, PART_SCHEMA), cfg)
