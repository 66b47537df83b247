"""Trade-feed streams: the deduplicated trade table and hourly spikes.

``ingest_trades`` appends each micro-batch's new trade ids to the trade
table. Copies of a trade can arrive any time later, so the table itself is
the deduplication state: a batch keeps its earliest copy of each id and
anti-joins the ids already stored (by earlier batches only, so a replayed
batch overwrites its own folder and stays idempotent). Trades are kept
however late they are.

``stream_spikes`` keeps tumbling one-hour totals per market in the state
store, bounded by a watermark on trade time; copies are dropped within the
watermark. Each trigger upserts the updated hours; the final table is the
newest version of every hour, tested against the market's threshold.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.operators.markets import spike_threshold
from bookpulse.operators.tape import trade_value
from bookpulse.operators.trades import TRADE_FIELDS
from bookpulse.streaming.storage import read_parquet_or_empty, stream_files

TRADE_SCHEMA = (
    "trade_id bigint, symbol string, ts timestamp, price double, amount double, side string, received_at timestamp"
)
TABLE_SCHEMA = (
    "trade_id bigint, symbol string, ts timestamp, price double, amount double, side string, "
    "value decimal(28,2), received_at timestamp, batch_id bigint"
)
#: What the spike stream takes at a time. Its state holds each trade of a trigger, so it can't be all.
SPIKE_BYTES = 1 << 27
HOUR_SCHEMA = "symbol string, hour_start timestamp, trade_count bigint, total_value decimal(38,2), batch_id bigint"


def _batch_out(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Append the batch's trade ids not stored by earlier batches (earliest copy of each)."""
    first = batch.groupBy("trade_id").agg(
        F.min_by(F.struct(*TRADE_FIELDS, "received_at"), F.col("received_at")).alias("t")
    )
    new = first.select(
        "trade_id",
        *[F.col(f"t.{c}").alias(c) for c in TRADE_FIELDS],
        trade_value(F.col("t.price"), F.col("t.amount")).alias("value"),
        F.col("t.received_at").alias("received_at"),
    )
    stored = read_parquet_or_empty(spark, table, TABLE_SCHEMA).filter(F.col("batch_id") < batch_id)
    new.join(stored.select("trade_id"), "trade_id", "left_anti").write.mode("overwrite").parquet(
        _batch_out(table, batch_id)
    )


def run_ingest(
    spark: SparkSession,
    trades_path: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Add the trades available now to ``table``; ``after_batch`` gets the new ones of each trigger and its number.

    Each trigger compares its trades with all stored ids, so one takes all
    files available unless ``files_per_trigger`` says otherwise.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, table)
        if after_batch is not None:
            after_batch(spark.read.parquet(_batch_out(table, batch_id)), batch_id)

    q = (
        stream_files(spark, trades_path, TRADE_SCHEMA, files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_trade_table(spark: SparkSession, table: str) -> DataFrame:
    return read_parquet_or_empty(spark, table, TABLE_SCHEMA).drop("batch_id")


def hourly_totals_stream(trades: DataFrame, allowed_lateness: str = "7 hours") -> DataFrame:
    """Streaming hourly count and exact value per market, copies dropped within the watermark."""
    d = (
        trades.withWatermark("ts", allowed_lateness)
        .dropDuplicatesWithinWatermark(["trade_id"])
        .withColumn("value", trade_value(F.col("price"), F.col("amount")))
    )
    return d.groupBy("symbol", F.window("ts", "1 hour").alias("w")).agg(
        F.count("*").alias("trade_count"), F.sum("value").cast("decimal(38,2)").alias("total_value")
    ).select("symbol", F.col("w.start").alias("hour_start"), "trade_count", "total_value")


def run_spikes(
    spark: SparkSession,
    trades_path: str,
    table: str,
    checkpoint: str,
    allowed_lateness: str = "7 hours",
    files_per_trigger: int | None = None,
) -> None:
    """Keep the newest total of every updated hour, per trigger, under ``batch_id=N``.

    A trigger takes files of ``SPIKE_BYTES`` unless ``files_per_trigger`` is given.
    """
    trades = stream_files(spark, trades_path, TRADE_SCHEMA, files_per_trigger, SPIKE_BYTES)
    hours = hourly_totals_stream(trades, allowed_lateness)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_out(table, batch_id))

    q = (
        hours.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_spikes(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every hour that reaches its market's threshold."""
    h = read_parquet_or_empty(spark, table, HOUR_SCHEMA)
    w = Window.partitionBy("symbol", "hour_start").orderBy(F.col("batch_id").desc())
    newest = h.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n", "batch_id")
    return (
        newest.withColumn("spike_threshold", spike_threshold(F.col("symbol")))
        .filter(F.col("total_value") >= F.col("spike_threshold"))
        .select("symbol", "hour_start", "trade_count", "total_value", "spike_threshold")
    )
