"""Book-level jobs over raw captures: one call per published result.

Each function takes a Spark session and the folder holding the input
tables and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.operators.book import ranked_sides
from bookpulse.operators.history import with_history
from bookpulse.operators.rules import with_rule_flags
from bookpulse.operators.snapshots import quarantined_captures, snapshots, valid_captures as choose_valid
from bookpulse.plans.health import evaluate, health_check_history as health_table
from bookpulse.sources import captures as cap
from bookpulse.sources.tables import Tables

KEY = ["symbol", "check_ts"]


def measured(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    t = Tables(spark, data_dir)
    return snapshots(t.captures if extra else t.books, cfg, extra)


def evaluated(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    t = Tables(spark, data_dir)
    return evaluate(snapshots(t.books, cfg), t.roster_files, cfg)


def book_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported spread percent and displayed price of every book panel."""
    return cap.book_headers(Tables(spark, data_dir).captures)


def valid_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first usable capture attempt per market and run, or none."""
    return choose_valid(Tables(spark, data_dir).books)


def rejected_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, check_ts) pairs with no usable attempt, with the attempt count and the reason."""
    return quarantined_captures(Tables(spark, data_dir).books)


def book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ask and bid levels of the chosen book of each successful check."""
    s = measured(spark, data_dir, extra=("levels",))
    return s.select(*KEY, F.explode("levels").alias("l")).select(
        *KEY,
        F.col("l.line_no").alias("line_no"),
        F.col("l.side").alias("side"),
        F.col("l.price").alias("price"),
        F.col("l.amount").alias("amount"),
        F.col("l.total").alias("total"),
    )


def best_levels(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best asks and n best bids of every successful book, ranked 1..n."""
    s = measured(spark, data_dir, extra=("levels",))
    asks, bids = ranked_sides(F.col("levels"))
    sides = F.array(
        F.struct(F.lit("ask").alias("side"), F.slice(asks, 1, n).alias("top")),
        F.struct(F.lit("bid").alias("side"), F.slice(bids, 1, n).alias("top")),
    )
    e = s.select(*KEY, F.explode(sides).alias("sd")).select(
        *KEY, F.col("sd.side").alias("side"), F.posexplode("sd.top").alias("i", "l")
    )
    return e.select(
        *KEY,
        "side",
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("l.line_no").alias("line_no"),
        F.col("l.price").alias("price"),
        F.col("l.amount").alias("amount"),
    )


def book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ask, best bid, mid and level counts per successful book."""
    return measured(spark, data_dir).select(
        *KEY, "ask_layers", "bid_layers", "best_ask", "best_bid", "mid", "spread_pct", "display_price"
    )


def liquidity_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional within 1.25x and 1.5x the reported spread around mid."""
    return measured(spark, data_dir).select(*KEY, "depth_125", "depth_150", "bid_depth_125", "ask_depth_125")


def depth_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted distance from mid of the best ten levels a side, in % of mid."""
    return measured(spark, data_dir).select(*KEY, "dws", "dws_poor")


def depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavier over lighter in-band side at 1.25x the spread."""
    return measured(spark, data_dir).select(*KEY, "imbalance_ratio", "heavier_side")


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and size of the best ask and best bid, to 8 places."""
    return measured(spark, data_dir).select(*KEY, "ba_p", "ba_a", "bb_p", "bb_a")


def flagged(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Measured books with the rules that need no target."""
    return with_rule_flags(measured(spark, data_dir, cfg).withColumn("confirmed", F.lit(False)), cfg)


def execution_cost(spark: SparkSession, data_dir: str, sizes: tuple[float, ...] = (1000.0, 5000.0, 50000.0)) -> DataFrame:
    """What buying or selling each of the given values at once would cost on every successful book.

    Levels are taken from the best price on, the last one in part.
    """
    asks, bids = ranked_sides(F.col("levels"))

    def offers(levels: Column) -> Column:
        return F.filter(levels, lambda level: (level["price"] > 0) & (level["amount"] > 0))

    sides = F.array(
        F.struct(F.lit("buy").alias("order_side"), offers(asks).alias("offers")),
        F.struct(F.lit("sell").alias("order_side"), offers(bids).alias("offers")),
    )
    orders = measured(spark, data_dir, extra=("levels",)).select(*KEY, "mid", F.inline(sides)).select(
        "*", F.explode(F.array(*(F.lit(float(size)) for size in sizes))).alias("size")
    )

    def take(done: Column, level: Column) -> Column:
        value = F.least(F.col("size") - done["value"], level["price"] * level["amount"])
        return F.struct((done["value"] + value).alias("value"), (done["base"] + value / level["price"]).alias("base"))

    nothing = F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("base"))
    offered = F.aggregate("offers", F.lit(0.0), lambda total, level: total + level["price"] * level["amount"])
    filled = orders.withColumns({"done": F.aggregate("offers", nothing, take), "complete": offered >= F.col("size")})
    filled = filled.withColumn("filled", F.when(F.col("complete"), F.col("size")).otherwise(F.col("done.value")))
    worse = F.when(F.col("order_side") == "buy", F.col("avg_price") - F.col("mid")).otherwise(F.col("mid") - F.col("avg_price"))
    return filled.withColumn("avg_price", F.try_divide("filled", "done.base")).select(
        *KEY,
        "order_side",
        "size",
        "filled",
        "complete",
        "avg_price",
        F.round(F.try_divide(worse, F.col("mid")) * 100, 8).alias("slippage_pct"),
    )


def crossed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose best bid is at or above the best ask (A1)."""
    return flagged(spark, data_dir).filter("crossed").select(*KEY, "best_bid", "best_ask")


def one_sided_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books missing a whole side (A3), naming the missing side."""
    return flagged(spark, data_dir).filter("one_sided").select(*KEY, "missing_side", "ask_layers", "bid_layers")


def shallow_books(spark: SparkSession, data_dir: str, min_layers: int = DEFAULT.min_layers) -> DataFrame:
    """Books with fewer than ``min_layers`` levels on either side (A2 shallow)."""
    return flagged(spark, data_dir, replace(DEFAULT, min_layers=min_layers)).filter("shallow").select(*KEY, "ask_layers", "bid_layers")


def thin_books(spark: SparkSession, data_dir: str, threshold: float = DEFAULT.thin_depth) -> DataFrame:
    """Books whose in-band depth at 1.25x is positive but under ``threshold`` (A4)."""
    return flagged(spark, data_dir, replace(DEFAULT, thin_depth=threshold)).filter("thin").select(*KEY, "depth_125")


def spread_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of the reported spread from target, the anomaly and its confirmation."""
    return evaluated(spark, data_dir).select(*KEY, "spread_pct", "target_spread", "diff", "anomaly", "confirmed")


def _moves_and_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    s = measured(spark, data_dir).withColumn("bad", F.lit(False))
    return with_history(s)


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displayed-price moves of 25% or more since the previous successful check."""
    h = _moves_and_stale(spark, data_dir).filter(F.col("change_pct").isNotNull())
    return h.select(
        *KEY,
        "prev_price",
        F.col("display_price").alias("price"),
        "change_pct",
        F.when(F.col("change_pct") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def stale_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats of an unchanged top of book; fires on every third repeat."""
    return _moves_and_stale(spark, data_dir).select(*KEY, "stale_ob_count", "stale_fired")


def strike_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive bad checks per market and when the current streak began."""
    return evaluated(spark, data_dir).select(*KEY, "bad", "strikes", "streak_start")


def health_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health result per market and successful check."""
    t = Tables(spark, data_dir)
    return health_table(t.books, t.roster_files)
