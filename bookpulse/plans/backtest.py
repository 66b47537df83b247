"""Replaying the health rules over the whole history under other limits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT
from bookpulse.operators.history import with_history
from bookpulse.operators.rules import with_issues, with_rule_flags, with_spread_deviation
from bookpulse.operators.snapshots import snapshots, with_targets
from bookpulse.sources.tables import Tables

#: Limits in the order min_layers, dws_poor, spread_high, spread_low, stale_cycles.
BASE = (DEFAULT.min_layers, DEFAULT.dws_poor_threshold, DEFAULT.spread_diff_high, DEFAULT.spread_diff_low, DEFAULT.stale_cycles)
SETTINGS = {
    "layers_15": (15, *BASE[1:]),
    "dws_1": (BASE[0], 1.0, *BASE[2:]),
    "spread_50": (*BASE[:2], 50.0, *BASE[3:]),
    "low_50": (*BASE[:3], -50.0, BASE[4]),
    "stale_2": (*BASE[:4], 2),
}
NAMES = ("min_layers", "dws_limit", "spread_high", "spread_low", "stale_cycles")


def rule_backtest(spark: SparkSession, data_dir: str, settings: dict[str, tuple] = SETTINGS) -> DataFrame:
    """Per setting and market, the warnings that its limits give, add and remove.

    Every measured book is judged once per setting, the monitor's own limits
    (``base``) included, so panels are parsed once for all of them.
    """
    t = Tables(spark, data_dir)
    limits = F.array(
        *(
            F.struct(F.lit(name).alias("setting"), *(F.lit(float(v)).alias(c) for c, v in zip(NAMES, values)))
            for name, values in {**settings, "base": BASE}.items()
        )
    )
    books = with_targets(snapshots(t.books), t.roster_files).select("*", F.inline(limits))
    books = books.withColumn("dws_poor", (F.col("dws") > F.col("dws_limit")) & ~F.isnan("dws"))
    own = replace(
        DEFAULT,
        min_layers=F.col("min_layers"),
        spread_diff_high=F.col("spread_high"),
        spread_diff_low=F.col("spread_low"),
        stale_cycles=F.col("stale_cycles").cast("long"),
    )
    judged = with_issues(with_history(with_rule_flags(with_spread_deviation(books, own), own), own, ("setting", "symbol")))
    warning = F.col("status") == "Warning"
    before = F.lag("status").over(Window.partitionBy("setting", "symbol").orderBy("check_ts"))
    in_base = F.max(F.when(F.col("setting") == "base", warning)).over(Window.partitionBy("symbol", "check_ts"))
    rows = judged.select(
        "setting",
        "symbol",
        "strikes",
        warning.alias("warning"),
        (warning & (before.isNull() | (before != "Warning"))).alias("starts"),
        in_base.alias("in_base"),
    )
    return rows.groupBy("setting", "symbol").agg(
        F.count("*").alias("checks"),
        F.count_if("warning").alias("warnings"),
        F.count_if("starts").alias("episodes"),
        F.max("strikes").alias("max_strikes"),
        F.count_if(F.col("warning") & ~F.col("in_base")).alias("added"),
        F.count_if(~F.col("warning") & F.col("in_base")).alias("removed"),
    )
