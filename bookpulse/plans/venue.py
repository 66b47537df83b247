"""Jobs that set captured tapes and books against the venue's own list of trades.

A tape shows a market's latest trades without ids. Tapes of a market overlap,
so trades alike in symbol, second, price and amount count as often as on the
single tape that shows most of them, never added up over tapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import hour_start, local_date
from bookpulse.operators.joins import by_day, day_of
from bookpulse.operators.history import top_struct, with_history
from bookpulse.operators.markets import spike_threshold
from bookpulse.operators.snapshots import snapshots
from bookpulse.operators.tape import tape_rows, trade_value, with_tape
from bookpulse.plans.trades import captured_tapes
from bookpulse.sources.tables import Tables

ALIKE = ["symbol", "ts", "price", "amount"]


def venue_trades(t: Tables) -> DataFrame:
    """The venue's trades, each once, with their value."""
    trades = t.venue_trades.select("trade_id", *ALIKE).dropDuplicates(["trade_id"])
    return trades.withColumn("value", trade_value(F.col("price"), F.col("amount")))


def tapes_of(captures: DataFrame, tape_reads: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Trades alike on each tape, of successful captures and of separate reads.

    Columns: symbol, seen_at, ts, price, amount, n (how often the tape shows them).
    """
    reads = tape_reads.dropDuplicates(["symbol", "read_at"]).select(
        "symbol", F.col("read_at").alias("check_ts"), F.col("read_at").alias("captured_at"), "tape_text"
    )
    kinds = (captured_tapes(captures, cfg), with_tape(reads, cfg))
    both = [tape_rows(tapes, todays_only=True, cfg=cfg, alike_once=True) for tapes in kinds]
    return both[0].unionByName(both[1]).select(F.col("captured_at").alias("seen_at"), *ALIKE, "n")


def trade_history_of(tapes: DataFrame) -> DataFrame:
    """One row per trade that the tapes show, with how many tapes show it, and when first and last."""
    copies = tapes.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    return copies.groupBy(*ALIKE, "copy").agg(
        F.count("*").alias("tapes"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )


def with_value(history: DataFrame) -> DataFrame:
    return history.select(
        *ALIKE, "copy", trade_value(F.col("price"), F.col("amount")).alias("value"), "tapes", "first_seen", "last_seen"
    )


def tape_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lasting trade history per market, built from all tapes."""
    t = Tables(spark, data_dir)
    return with_value(trade_history_of(tapes_of(t.captures, t.tape_reads)))


def extend_history(history: DataFrame, tapes: DataFrame) -> DataFrame:
    """A history with further tapes added, in any order; the tapes must not be part of it yet."""
    both = history.select(*ALIKE, "copy", "tapes", "first_seen", "last_seen").unionByName(trade_history_of(tapes))
    merged = both.groupBy(*ALIKE, "copy").agg(
        F.sum("tapes").alias("tapes"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return with_value(merged)


def write_trade_history(history: DataFrame, path: str, cfg: HealthConfig = DEFAULT) -> None:
    """Write a history partitioned by local date; dates that it doesn't hold stay as they are."""
    dated = history.withColumn("trade_date", local_date(F.col("ts"), cfg.offset_seconds))
    writer = dated.repartition("trade_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("trade_date").parquet(path)


def tape_coverage_daily(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per market and local day, the share of the venue's trades that some tape showed."""
    t = Tables(spark, data_dir)
    second = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 1_000_000))
    traded = venue_trades(t).withColumn("ts", second).select(*ALIKE, F.lit(1).alias("k"), F.lit(0).alias("n"))
    known = " AND ".join(f"{column} IS NOT NULL" for column in ALIKE)  # an unknown value is like no other
    tapes = tapes_of(t.captures, t.tape_reads, cfg).where(known).select(*ALIKE, F.lit(0).alias("k"), "n")
    # Trades and tapes meet in one grouping; a join would shuffle both again after they were counted.
    alike = traded.unionByName(tapes).groupBy(*ALIKE).agg(F.sum("k").alias("k"), F.max("n").alias("m")).where("k > 0")
    j = alike.withColumns({"seen": F.least("k", "m"), "value": trade_value(F.col("price"), F.col("amount"))})
    g = j.groupBy("symbol", local_date(F.col("ts"), cfg.offset_seconds).alias("trade_date")).agg(
        F.sum("k").alias("trades"),
        F.sum("seen").alias("shown"),
        F.sum(F.col("value") * F.col("k")).cast("decimal(38,2)").alias("total_value"),
        F.sum(F.col("value") * F.col("seen")).cast("decimal(38,2)").alias("shown_value"),
    )
    return g.select(
        "symbol", "trade_date", "trades", "shown", (F.col("shown") / F.col("trades")).alias("shown_share"), "total_value", "shown_value"
    )


def stale_run_audit(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """The trades made during each unchanged top of book that fired the stale rule."""
    t = Tables(spark, data_dir)
    books = with_history(snapshots(t.books, cfg).withColumn("bad", F.lit(False)), cfg)
    by_check = Window.partitionBy("symbol").orderBy("check_ts")
    books = books.withColumn("top", top_struct())
    same = F.coalesce(F.col("top") == F.lag("top").over(by_check), F.lit(False))
    numbered = books.withColumn("new", (~same).cast("int")).withColumn(
        "run", F.sum("new").over(by_check.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = (
        numbered.groupBy("symbol", "run")
        .agg(
            F.min("check_ts").alias("start_ts"),
            F.max("check_ts").alias("end_ts"),
            F.count("*").alias("checks"),
            F.count_if("stale_fired").alias("fired"),
            F.min_by("captured_at", "check_ts").alias("after"),
            F.max_by("captured_at", "check_ts").alias("until"),
        )
        .where("fired > 0")
        .drop("run")
    )
    trades = venue_trades(t).select(F.col("symbol").alias("traded"), "ts", "value", day_of(F.col("ts")).alias("trade_day"))
    during = (
        (F.col("traded") == F.col("symbol"))
        & (F.col("trade_day") == F.col("_day"))
        & (F.col("ts") > F.col("after"))
        & (F.col("ts") <= F.col("until"))
    )
    return (
        by_day(runs, "after", "until")
        .join(trades, during, "left")
        .groupBy("symbol", "start_ts", "end_ts", "checks", "fired")
        .agg(
            F.count("ts").alias("trades"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("traded_value"),
        )
    )


def spike_alert_audit(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Market-hours whose spike was confirmed, missed or raised in error, judged by the venue's trades."""
    t = Tables(spark, data_dir)
    limit = spike_threshold(F.col("symbol"))
    hour = hour_start(F.col("ts")).alias("hour_start")
    so_far = F.sum("value").over(Window.partitionBy("symbol", "hour_start").orderBy("ts"))  # equal times count together
    venue = (
        venue_trades(t)
        .select("symbol", "ts", "value", hour)
        .withColumn("so_far", so_far)
        .groupBy("symbol", "hour_start")
        .agg(F.sum("value").alias("total_value"), F.min(F.when(F.col("so_far") >= limit, F.col("ts"))).alias("reached_at"))
    )
    flagged = (
        tape_rows(captured_tapes(t.captures, cfg), todays_only=True, cfg=cfg)
        .groupBy("symbol", "check_ts", hour)
        .agg(F.sum("value").alias("on_tape"))
        .where(F.col("on_tape") >= limit)
        .groupBy("symbol", "hour_start")
        .agg(F.count("*").alias("alerts"), F.min("check_ts").alias("first_alert"))
    )
    j = venue.join(flagged, ["symbol", "hour_start"], "full").where((F.col("total_value") >= limit) | F.col("alerts").isNotNull())
    reached = F.coalesce(F.col("total_value") >= limit, F.lit(False))
    return j.select(
        "symbol",
        "hour_start",
        F.coalesce("total_value", F.lit(0)).cast("decimal(38,2)").alias("total_value"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
        "first_alert",
        F.when(reached, F.col("reached_at")).alias("reached_at"),
        F.when(~reached, "unconfirmed").when(F.col("alerts").isNull(), "missed").otherwise("confirmed").alias("verdict"),
    )
