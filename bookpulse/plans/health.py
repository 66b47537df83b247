"""The health-check job: raw captures and rosters to one result per market and check.

Plan: parse and measure every attempt where it is stored, reduce each
attempt to compact flags and metrics, choose one attempt per
(symbol, check_ts) with partial aggregation (copies collapse before the
shuffle), then one shuffle by market of one row per check serves the history
windows and the roster tie-break. A market's window holds one row per run.
The roster is a small dimension joined on symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.numbers import depth_text, round_half_binary
from bookpulse.operators.history import SLICE_SECONDS, with_history
from bookpulse.operators.rules import with_issues, with_rule_flags, with_spread_deviation
from bookpulse.operators.snapshots import snapshots, with_targets

HEALTH_COLUMNS = [
    "symbol",
    "check_ts",
    "captured_at",
    "monitor_only",
    "status",
    "issues",
    "actionable",
    "strikes",
    "current_spread",
    "target_spread",
    "percent_diff",
    "ask_layers",
    "bid_layers",
    "dws",
    "dws_poor",
    "depth_125",
    "depth_150",
    "depth_125_text",
    "depth_150_text",
    "imbalance_ratio",
    "heavier_side",
    "stale_ob_count",
]


def evaluate(
    snaps: DataFrame,
    roster_files: DataFrame,
    cfg: HealthConfig = DEFAULT,
    seeds: DataFrame | None = None,
    slice_seconds: int | None = SLICE_SECONDS,
) -> DataFrame:
    """Rules, history and issues over measured books (all working columns kept).

    ``seeds`` optionally holds one row per market to resume from (see
    :mod:`bookpulse.plans.state`); seed rows are dropped from the result.
    ``slice_seconds`` is passed on to :func:`with_history`.
    """
    d = with_targets(snaps, roster_files)
    d = with_spread_deviation(d, cfg)
    d = with_rule_flags(d, cfg)
    if seeds is not None:
        d = d.withColumn("_seed", F.lit(False)).unionByName(seeds, allowMissingColumns=True)
    d = with_history(d, cfg, slice_seconds=slice_seconds)
    if seeds is not None:
        d = d.filter(~F.col("_seed")).drop("_seed")
    d = with_issues(d)
    return d


def present(d: DataFrame) -> DataFrame:
    """Round and format working columns into the published health columns."""
    return d.withColumns(
        {
            "current_spread": F.col("spread_pct"),
            "dws_raw": F.col("dws"),
            "percent_diff": round_half_binary(F.col("diff"), 2),
            "dws": round_half_binary(F.col("dws"), 4),
            "imbalance_ratio": round_half_binary(F.col("imbalance_ratio"), 2),
            "depth_125_text": depth_text(F.col("depth_125")),
            "depth_150_text": depth_text(F.col("depth_150")),
        }
    )


def health_rows(captures: DataFrame, roster_files: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Evaluated and presented health rows with every working column."""
    return present(evaluate(snapshots(captures, cfg), roster_files, cfg))


def health_check_history(captures: DataFrame, roster_files: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One health result per market and successful check."""
    return health_rows(captures, roster_files, cfg).select(*HEALTH_COLUMNS)
