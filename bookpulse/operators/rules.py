"""Health rules over per-book metrics, and the issue list they produce.

Rules, in the order their tokens appear in the issue string:

- ``A1:CRITICAL`` crossed book: both sides exist and best bid >= best ask.
- ``A3:CRITICAL`` one-sided book: no asks, or else no bids.
- ``A2:HIGH`` spread anomaly: deviation from target above +100% or below
  -75%; it adds a strike only when confirmed by a poor depth-weighted spread.
- ``A2:HIGH`` shallow book: fewer than ``min_layers`` levels on either side.
- ``A4:MEDIUM`` thin book: in-band depth positive but under ``thin_depth``.
- ``STALE:HIGH`` the top of book repeated for the stale cycle.

The actionable subset, in its own order, is critical, shallow, confirmed
spread, stale; a check with any actionable issue is a Warning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig

# Readable descriptions of issue codes; any other code is its own label.
ISSUE_LABELS = {
    "A1": "Best bid at or above best ask",
    "A2": "Spread off target, or too few levels",
    "A3": "No orders on one side",
    "A4": "Little value near the mid price",
    "A5": "One side far heavier than the other",
}


def both_sides() -> Column:
    return (F.col("ask_layers") > 0) & (F.col("bid_layers") > 0)


def with_spread_deviation(df: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """diff, anomaly and confirmed from spread_pct, target_spread and dws."""
    t, s = F.col("target_spread"), F.col("spread_pct")
    diff = F.when(t.isNotNull() & (t != 0), F.try_divide(s - t, t) * 100.0)
    anomaly = F.coalesce((diff > cfg.spread_diff_high) | (diff < cfg.spread_diff_low), F.lit(False))
    return df.withColumns(
        {"diff": diff, "anomaly": anomaly, "confirmed": anomaly & F.col("dws_poor")}
    )


def with_rule_flags(df: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """crossed, one_sided (with missing_side), shallow, thin and bad."""
    crossed = both_sides() & F.coalesce(F.col("best_bid") >= F.col("best_ask"), F.lit(False))
    missing = F.when(F.col("ask_layers") == 0, F.lit("asks")).when(F.col("bid_layers") == 0, F.lit("bids"))
    shallow = F.least("ask_layers", "bid_layers") < cfg.min_layers
    thin = (F.col("depth_125") > 0) & (F.col("depth_125") < cfg.thin_depth)
    return df.withColumns(
        {
            "crossed": crossed,
            "missing_side": missing,
            "one_sided": missing.isNotNull(),
            "shallow": shallow,
            "thin": thin,
            "bad": crossed | missing.isNotNull() | shallow | F.col("confirmed"),
        }
    )


def _issue(cond: Column, code: str, rule: str, severity: str, actionable: Column, detail: Column) -> Column:
    return F.when(
        cond,
        F.struct(
            F.lit(code).alias("code"),
            F.lit(rule).alias("rule"),
            F.lit(severity).alias("severity"),
            detail.alias("label"),
            actionable.alias("actionable"),
        ),
    )


def with_issues(df: DataFrame) -> DataFrame:
    """issue_list, issues, actionable and status from the rule flags."""
    yes = F.lit(True)
    issue_list = F.array_compact(
        F.array(
            _issue(F.col("crossed"), "A1", "crossed", "CRITICAL", yes,
                   F.format_string("bid %s meets ask %s",
                                   F.col("best_bid").cast("string"), F.col("best_ask").cast("string"))),
            _issue(F.col("one_sided"), "A3", "one_sided", "CRITICAL", yes,
                   F.concat(F.lit("nobody offers "), F.col("missing_side"))),
            _issue(F.col("anomaly"), "A2", "spread", "HIGH", F.col("confirmed"),
                   F.format_string("spread is %s%%, wanted %s%%",
                                   F.col("spread_pct").cast("string"), F.col("target_spread").cast("string"))),
            _issue(F.col("shallow"), "A2", "shallow", "HIGH", yes,
                   F.format_string("only %d ask and %d bid levels", F.col("ask_layers"), F.col("bid_layers"))),
            _issue(F.col("thin"), "A4", "thin", "MEDIUM", F.lit(False),
                   F.concat(F.lit("value near mid is just "), F.col("depth_125").cast("string"))),
            _issue(F.col("stale_fired"), "STALE", "stale", "HIGH", yes,
                   F.lit("best prices and sizes stand still")),
        )
    )
    d = df.withColumn("issue_list", issue_list)
    lst = F.col("issue_list")
    act = F.concat(
        F.filter(lst, lambda i: i["severity"] == "CRITICAL"),
        F.filter(lst, lambda i: i["rule"] == "shallow"),
        F.filter(lst, lambda i: (i["rule"] == "spread") & i["actionable"]),
        F.filter(lst, lambda i: i["rule"] == "stale"),
    )

    def tokens(a: Column) -> Column:
        return F.array_join(F.transform(a, lambda i: F.concat(i["code"], F.lit(":"), i["severity"])), "|")

    return d.withColumns(
        {
            "issues": tokens(lst),
            "actionable": tokens(act),
            "status": F.when(F.size(act) > 0, F.lit("Warning")).otherwise(F.lit("Checked")),
        }
    )


def issue_label(code: Column) -> Column:
    """Readable label of an issue code; unknown codes are their own label."""
    m = F.create_map(*[x for k, v in ISSUE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, code), code)
