"""Per-market state across checks, restated as window functions.

The monitor keeps, per market, the previous displayed price, a counter of
unchanged tops of book and a streak of bad checks. Over a table of
successful checks these are running windows over ``(symbol, check_ts)``:
each is "position since the last run start", found with a running ``max``
of the run start, so one sort serves all three.

A long history is cut into slices of time, so that one market's checks run in
many tasks. The windows stay within a slice. Each slice is then reduced to a
row: what it ends with, and whether its runs began before it. A window over
these few rows carries prices, stale runs and streaks from slice to slice,
and the checks of a run that began earlier are counted on from there.

Resuming from saved state adds one seed row per market before its first
check; the seed carries the stored price, top of book, stale position and
streak, and is removed after the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.streaming.storage import written

#: Length of the slices that a history is cut into: four weeks, a few hundred checks of each market.
SLICE_SECONDS = 28 * 24 * 3600
TOP_FIELDS = ("ba_p", "ba_a", "bb_p", "bb_a")


def top_struct() -> F.Column:
    """Top of book as one comparable value, null when any field is null."""
    cols = [F.col(c) for c in TOP_FIELDS]
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.struct(*cols))


def with_seed_columns(df: DataFrame) -> DataFrame:
    """The columns that seed rows carry, with the values of ordinary rows where there is no seed."""
    defaults = {
        "_seed": F.lit(False),
        "_stale_base": F.lit(0).cast("long"),
        "_strike_base": F.lit(1).cast("long"),
    }
    start = F.col("captured_at")
    if "_streak_from" in df.columns:  # a stored streak may have no start time
        start = F.when(F.coalesce("_seed", F.lit(False)), F.col("_streak_from")).otherwise(F.coalesce("_streak_from", start))
    return df.withColumns(
        {
            **{name: F.coalesce(F.col(name), value) if name in df.columns else value for name, value in defaults.items()},
            "_streak_from": start,
        }
    )


def _within_slices(df: DataFrame, key: list[str]) -> DataFrame:
    """Number the checks of each slice and find where the run and the streak of each began in it.

    Adds _rn, _top, _previous (displayed price), and the structs _run and
    _streak: the number of their first check, the position it starts with and
    since when.
    """
    w = Window.partitionBy(*key).orderBy("check_ts")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df.withColumns({"_rn": F.row_number().over(w).cast("long"), "_top": top_struct()})
    prev_top, prev_bad = F.lag("_top").over(w), F.lag("bad").over(w)
    new_run = F.col("_top").isNull() | prev_top.isNull() | (F.col("_top") != prev_top)
    stale_base = F.when(F.col("_top").isNotNull(), F.col("_stale_base")).otherwise(F.lit(0).cast("long"))
    new_streak = F.col("bad") & (prev_bad.isNull() | ~prev_bad)
    run = F.struct(F.col("_rn").alias("rn"), stale_base.alias("base"))
    streak = F.struct(F.col("_rn").alias("rn"), F.col("_strike_base").alias("base"), F.col("_streak_from").alias("start"))
    return d.withColumns(
        {
            "_previous": F.lag("display_price").over(w),
            "_run": F.max(F.when(new_run, run)).over(upto),
            "_streak": F.max(F.when(new_streak, streak)).over(upto),
        }
    )


def _carried(d: DataFrame, market: tuple[str, ...]) -> DataFrame:
    """What each slice takes over from those before it: a row for each market and slice.

    _price, the last displayed price; _stale, the position in its run of the
    last check, if the slice goes on with the same top of book; _strikes and
    _since, the streak that the last check was in, if any.
    """
    ends = d.groupBy(*market, "_slice").agg(
        F.count("*").alias("n"),
        F.min_by("_top", "check_ts").alias("first_top"),
        F.min_by("bad", "check_ts").alias("first_bad"),
        F.max_by(F.struct("display_price", "_top", "bad", "_run", "_streak"), "check_ts").alias("last"),
    )
    w = Window.partitionBy(*market).orderBy("_slice")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ends.withColumns(
        {
            "total": F.sum("n").over(upto),
            "same_top": F.coalesce(F.lag("last._top").over(w) == F.col("first_top"), F.lit(False)),
            "still_bad": F.coalesce(F.lag("last.bad").over(w) & F.col("first_bad"), F.lit(False)),
        }
    )
    # a run that fills its slice and began earlier has no start here: the latest start before it counts
    run_goes_on = F.col("same_top") & (F.col("last._run.rn") == 1)
    streak_goes_on = F.col("still_bad") & (F.col("last._streak.rn") == 1)
    before = F.col("total") - F.col("n")
    run_start = before + F.col("last._run.rn") - F.col("last._run.base")
    streak_start = F.struct(
        (before + F.col("last._streak.rn") - F.col("last._streak.base")).alias("at"), F.col("last._streak.start").alias("since")
    )
    ends = ends.withColumns(
        {
            "run_start": F.last(F.when(~run_goes_on, run_start), ignorenulls=True).over(upto),
            "streak": F.last(F.when(F.col("last.bad") & ~streak_goes_on, streak_start), ignorenulls=True).over(upto),
        }
    )
    return ends.select(
        *market,
        "_slice",
        F.lag("last.display_price").over(w).alias("_price"),
        F.when(F.col("same_top"), F.lag(F.col("total") - F.col("run_start")).over(w)).alias("_stale"),
        F.when(F.col("still_bad"), F.lag(F.col("total") - F.col("streak.at")).over(w)).alias("_strikes"),
        F.when(F.col("still_bad"), F.lag("streak.since").over(w)).alias("_since"),
    )


def with_price_change(df: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Add change_pct, the change from prev_price to display_price where it is large enough to report."""
    price, prev = F.col("display_price"), F.col("prev_price")
    change = F.try_divide(price - prev, prev) * 100.0
    move = price.isNotNull() & prev.isNotNull() & (prev != 0) & (F.abs(change) >= cfg.price_move_pct)
    return df.withColumn("change_pct", F.when(move, change))


def with_history(
    df: DataFrame,
    cfg: HealthConfig = DEFAULT,
    market: tuple[str, ...] = ("symbol",),
    slice_seconds: int | None = SLICE_SECONDS,
) -> DataFrame:
    """Add price moves, stale counts and strike streaks per market (rows equal in the ``market`` columns).

    Input: one row per successful (symbol, check_ts) with ``captured_at``,
    ``display_price``, top-of-book fields and ``bad`` (a strike-adding rule
    fired). Optional seed columns: ``_seed`` (bool), ``_stale_base`` and
    ``_strike_base`` (starting positions) and ``_streak_from``.

    The history is cut into slices of ``slice_seconds``, for which the input
    is written once; None keeps each market whole, which suits a few checks.

    Adds prev_price, change_pct (when a move fires), stale_ob_count,
    stale_fired, strikes and streak_start.
    """
    d = with_seed_columns(df)
    if slice_seconds is None:
        d = _within_slices(d, list(market)).withColumns(
            {
                "_price": F.lit(None).cast("double"),
                "_stale": F.lit(None).cast("long"),
                "_strikes": F.lit(None).cast("long"),
                "_since": F.lit(None).cast("timestamp"),
            }
        )
    else:
        d = d.withColumn("_slice", F.floor(F.unix_timestamp("check_ts") / slice_seconds))
        d = _within_slices(written(d, "history"), [*market, "_slice"])
        d = d.join(_carried(d, market), [*market, "_slice"]).drop("_slice")

    from_earlier = (F.col("_run.rn") == 1) & F.col("_stale").isNotNull()
    r = F.when(from_earlier, F.col("_stale") + F.col("_rn")).otherwise(F.col("_rn") - F.col("_run.rn") + F.col("_run.base"))
    bad_earlier = (F.col("_streak.rn") == 1) & F.col("_strikes").isNotNull()
    strikes = F.when(bad_earlier, F.col("_strikes") + F.col("_rn")).otherwise(
        F.col("_rn") - F.col("_streak.rn") + F.col("_streak.base")
    )
    d = d.withColumns(
        {
            "prev_price": F.when(F.col("_rn") == 1, F.col("_price")).otherwise(F.col("_previous")),
            "_position": r,
        }
    )
    turn = F.pmod("_position", F.lit(cfg.stale_cycles))
    return with_price_change(d, cfg).withColumns(
        {
            "stale_ob_count": turn.cast("long"),
            "stale_fired": (F.col("_position") > 0) & (turn == 0),
            "strikes": F.when(F.col("bad"), strikes).otherwise(F.lit(0)).cast("long"),
            "streak_start": F.when(
                F.col("bad"), F.when(bad_earlier, F.col("_since")).otherwise(F.col("_streak.start"))
            ),
        }
    ).drop(
        "_rn", "_top", "_run", "_streak", "_previous", "_price", "_stale", "_strikes", "_since", "_position",
        "_stale_base", "_strike_base", "_streak_from",
    )
