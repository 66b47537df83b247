"""Report jobs over the health table and the status history: day summaries,
rankings, market cards, run summaries, alerts, digests and the latest
snapshot; plus the snapshot sink.

Per-run and per-day reports group by the run or the date; the groups hold
one row per market, so they are bounded by the roster, not by history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import local_date, utc_text
from bookpulse.operators.snapshots import MEASURED_COLUMNS, attempt_books, snapshots, valid_captures as choose_valid
from bookpulse.operators.tape import with_spiked_hours
from bookpulse.plans.health import evaluate, health_rows, present
from bookpulse.operators.logs import check_numbers
from bookpulse.plans.logs import history, issue_rows_of, with_worst
from bookpulse.plans.markets import rosters_at
from bookpulse.sources.tables import Tables
from bookpulse.streaming.storage import written

KEY = ["symbol", "check_ts"]
# Status order of the market ranking; any other status (null included) comes last.
RANK_STATUSES = ["WARNING", "CHECKED", "SKIPPED"]


def _with_last(h: DataFrame) -> DataFrame:
    """Adds ``_last``, the date's highest check number (a date's log rows are one task's worth)."""
    return h.withColumn("_last", F.max("check_no").over(Window.partitionBy("log_date")))


def _latest_rows(h: DataFrame) -> DataFrame:
    """Rows of each date's highest check number."""
    return _with_last(h).filter(F.col("check_no") == F.col("_last")).drop("_last")


def _day_markets_with_last_status(h: DataFrame) -> DataFrame:
    """One row per (log_date, symbol) with the status at the date's highest check."""
    at_last = F.when(F.col("check_no") == F.col("_last"), F.struct(F.col("status").alias("s")))
    return _with_last(h).groupBy("log_date", "symbol").agg(F.max(at_last)["s"].alias("last_status"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: markets, checks run, and the latest check's time and status and severity counts."""
    h = _with_last(with_worst(history(Tables(spark, data_dir))))
    last = F.col("check_no") == F.col("_last")
    return h.groupBy("log_date").agg(
        F.countDistinct("symbol").alias("markets"),
        F.max("check_no").alias("checks_run"),
        F.max(F.when(last, F.col("check_time"))).alias("last_check_time"),
        F.count_if(last & (F.col("status") == "CHECKED")).alias("checked"),
        F.count_if(last & (F.col("status") == "WARNING")).alias("warning"),
        F.count_if(last & (F.col("status") == "SKIPPED")).alias("skipped"),
        F.count_if(last & (F.col("worst") == "CRITICAL")).alias("critical"),
        F.count_if(last & (F.col("worst") == "HIGH")).alias("high"),
    )


def warning_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets in warning at each day's latest check, with their issues."""
    h = history(Tables(spark, data_dir))
    return _latest_rows(h).filter(F.col("status") == "WARNING").select("log_date", "symbol", "check_no", "issues")


def status_progression(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Each market's last ``n`` checks of a day, newest first, classed for display."""
    h = with_worst(history(Tables(spark, data_dir)))
    w = Window.partitionBy("log_date", "symbol").orderBy(F.col("check_no").desc())
    cls = (
        F.when(F.col("worst") == "CRITICAL", F.lit("critical"))
        .when(F.col("status") == "WARNING", F.lit("warning"))
        .when(F.col("status") == "CHECKED", F.lit("checked"))
        .otherwise(F.lit("skipped"))
    )
    return (
        h.withColumn("pos", F.row_number().over(w).cast("int"))
        .filter(F.col("pos") <= n)
        .select("log_date", "symbol", "pos", "check_no", cls.alias("class"))
    )


def _status_rank(status: Column) -> Column:
    r = F.lit(len(RANK_STATUSES))
    for i, s in reversed(list(enumerate(RANK_STATUSES))):
        r = F.when(status == s, F.lit(i)).otherwise(r)
    return r


def market_ranking(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """A day's markets ordered warnings, checked, skipped, other; ties in roster order."""
    t = Tables(spark, data_dir)
    h = history(t, cfg)
    day = _day_markets_with_last_status(h)
    # The roster in effect at the end of each local date (its next local midnight).
    dates = t.log_files.select("log_date").unionByName(check_numbers(t.checks, cfg).select("log_date"))
    ends = dates.distinct().select(
        "log_date",
        F.timestamp_seconds((F.unix_date("log_date") + 1) * F.lit(86_400) - cfg.offset_seconds).alias("_end"),
    )
    places = rosters_at(ends, t.roster_files, "_end").select("_end", "symbol", "path", "roster_pos")
    places = ends.join(places, "_end").drop("_end")
    j = day.join(places, ["log_date", "symbol"], "left")
    w = Window.partitionBy("log_date").orderBy(
        _status_rank(F.col("last_status")),
        F.col("path").asc_nulls_last(),
        F.col("roster_pos").asc_nulls_last(),
        F.col("symbol"),
    )
    return j.select(
        "log_date", "symbol", F.row_number().over(w).cast("int").alias("rank"), F.col("last_status").alias("status")
    )


def market_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and day: checks by status and the share of healthy results."""
    h = history(Tables(spark, data_dir))
    g = h.groupBy("log_date", "symbol").agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("status") == "CHECKED").alias("checked"),
        F.count_if(F.col("status") == "WARNING").alias("warning"),
        F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
        F.count_if(F.col("status").isNull()).alias("blank"),
    )
    return g.withColumn(
        "healthy_share", F.try_divide(F.col("checked").cast("double"), (F.col("checked") + F.col("warning")).cast("double"))
    )


def issue_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, issue code and severity: tokens logged and the checks and markets they touch."""
    r = issue_rows_of(history(Tables(spark, data_dir)))
    return r.groupBy("log_date", "code", "severity").agg(
        F.count("*").alias("tokens"),
        F.countDistinct("symbol", "check_no").alias("checks"),
        F.countDistinct("symbol").alias("markets"),
    )


def health(t: Tables, cfg: HealthConfig = DEFAULT) -> DataFrame:
    return health_rows(t.books, t.roster_files, cfg)


def health_and_spikes(t: Tables, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Health rows with the hours that spiked on their tapes (``spiked``), from one parse of the captures."""
    snaps = with_spiked_hours(snapshots(t.captures, cfg, extra=("tape_text",)), cfg)
    return present(evaluate(snaps, t.roster_files, cfg))


def depth_daily_stats(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per market and local day: spread, depth and DWS statistics over successful checks."""
    h = health(Tables(spark, data_dir), cfg)
    return h.groupBy("symbol", local_date(F.col("check_ts"), cfg.offset_seconds).alias("log_date")).agg(
        F.count("*").alias("checks"),
        F.min("depth_125").alias("min_depth"),
        F.avg("depth_125").alias("avg_depth"),
        F.max("depth_125").alias("max_depth"),
        F.avg("dws_raw").alias("avg_dws"),
        F.avg("current_spread").alias("avg_spread"),
        F.count_if(F.col("status") == "Warning").alias("warnings"),
        F.max_by("depth_125_text", "check_ts").alias("last_depth_text"),
    )


# Relative rank error of approximate quantiles is 1 / this accuracy.
QUANTILE_ACCURACY = 10_000


def spread_quantiles_approx(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of reported spread per market and day."""
    s = snapshots(Tables(spark, data_dir).books, cfg)
    q = F.percentile_approx("spread_pct", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    g = s.groupBy("symbol", local_date(F.col("check_ts"), cfg.offset_seconds).alias("log_date")).agg(
        F.count("*").alias("checks"), q.alias("_q")
    )
    return g.select("symbol", "log_date", "checks", *[F.get("_q", i).alias(c) for i, c in enumerate(["p10", "p50", "p90"])])


def run_summary(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per run: configured and checked markets, warnings, skips, duration and spiking markets."""
    t = Tables(spark, data_dir)
    h = health_and_spikes(t, cfg).select(
        *KEY, F.lit(True).alias("_ok"), (F.col("status") == "Warning").alias("_warn"), (F.size("spiked") > 0).alias("_spiked")
    )
    listed = rosters_at(t.checks, t.roster_files).select(*KEY, F.lit(True).alias("_listed"))
    flags = ["_ok", "_warn", "_spiked", "_listed"]
    per_market = (
        h.unionByName(listed, allowMissingColumns=True).groupBy(*KEY).agg(*(F.max(flag).alias(flag) for flag in flags))
    )
    counts = per_market.groupBy("check_ts").agg(
        F.count_if(F.col("_listed")).alias("configured"),
        F.count_if(F.col("_listed") & F.col("_ok").isNull()).alias("skipped"),
        F.count_if(F.col("_ok")).alias("checked"),
        F.count_if(F.col("_warn")).alias("warnings"),
        F.count_if(F.col("_spiked")).alias("spike_markets"),
    )
    zero = F.lit(0).cast("long")
    out = t.checks.join(counts, "check_ts", "left")
    return out.select(
        "check_ts",
        "started_at",
        ((F.unix_micros("check_ts") - F.unix_micros("started_at")) / 1_000_000.0).alias("duration_seconds"),
        F.coalesce("configured", zero).alias("configured"),
        F.coalesce("checked", zero).alias("checked"),
        F.coalesce("warnings", zero).alias("warnings"),
        F.coalesce("skipped", zero).alias("skipped"),
        F.coalesce("spike_markets", zero).alias("spike_markets"),
    )


def _fmt(x: Column, places: int) -> Column:
    return F.regexp_replace(F.format_number(x, places), ",", "")


def alerts(h: DataFrame) -> DataFrame:
    """Price-move and critical-issue alerts from evaluated health rows."""
    moves = h.filter(F.col("change_pct").isNotNull()).select(
        *KEY,
        F.lit("PRICE_MOVE").alias("kind"),
        F.lit(None).cast("string").alias("code"),
        F.col("change_pct").alias("value"),
        F.format_string(
            "%s displayed price moved %s%% (%s -> %s)",
            F.col("symbol"),
            F.concat(F.when(F.col("change_pct") > 0, F.lit("+")).otherwise(F.lit("")), _fmt(F.col("change_pct"), 2)),
            F.col("prev_price").cast("string"),
            F.col("display_price").cast("string"),
        ).alias("label"),
    )
    crit = h.select(*KEY, F.explode(F.filter("issue_list", lambda i: i["severity"] == "CRITICAL")).alias("i")).select(
        *KEY,
        F.lit("CRITICAL").alias("kind"),
        F.col("i.code").alias("code"),
        F.lit(None).cast("double").alias("value"),
        F.format_string("%s %s:CRITICAL %s", F.col("symbol"), F.col("i.code"), F.col("i.label")).alias("label"),
    )
    return moves.unionByName(crit)


def alert_feed(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One feed of price-move and critical-issue alerts across markets and runs."""
    return alerts(health(Tables(spark, data_dir), cfg))


def _roster_key() -> Column:
    """Roster order of a market at its run: path, position, unlisted last, then symbol."""
    return F.struct(
        F.col("roster_path").isNull().alias("unlisted"),
        F.col("roster_path").alias("path"),
        F.col("roster_pos").alias("pos"),
        F.col("symbol").alias("symbol"),
    )


def facts() -> Column:
    """What someone needs to know about a market's book before acting, as text."""
    spread = F.format_string("spread %s%%", _fmt(F.col("current_spread"), 2))
    target = F.format_string("target %s%%", _fmt(F.col("target_spread"), 2))
    return F.concat_ws(
        ", ",
        spread,
        F.when(F.col("monitor_only"), F.lit("no target, monitored only")).otherwise(target),
        F.format_string("%s%% off target", _fmt(F.col("percent_diff"), 2)),
        F.format_string("depth-weighted %s%%", _fmt(F.col("dws"), 4)),
        F.format_string("%d ask and %d bid levels", F.col("ask_layers"), F.col("bid_layers")),
        F.format_string("depth %s / %s", F.col("depth_125_text"), F.col("depth_150_text")),
    )


def notices(h: DataFrame, threshold: int = 3, cooldown_minutes: int = 30) -> DataFrame:
    """Notices about markets whose trouble lasts, from health rows.

    A streak of bad checks gives its first notice when it has ``threshold``
    strikes, and another for each later check that comes at least the cooldown after
    the last notice. Whether a check gives one depends on the notice before it, so a
    streak is followed in order, within one row that holds its checks.
    """
    columns = [name for name in NOTICE_COLUMNS if name not in ("symbol", "notice_no", "message")]
    message = F.format_string("%s, %d strikes: %s; %s", F.col("symbol"), F.col("strikes"), F.col("actionable"), facts())
    due = h.where(F.col("strikes") >= threshold).select("symbol", F.struct(*columns, message.alias("message")).alias("check"))
    streaks = due.groupBy("symbol", F.col("check.streak_start").alias("since")).agg(
        F.array_sort(F.collect_list("check")).alias("checks")
    )
    wait = F.make_dt_interval(mins=F.lit(cooldown_minutes))

    def send(sent: Column, check: Column) -> Column:
        last = F.try_element_at(sent, F.lit(-1))["check_ts"]
        return F.when(last.isNull() | (check["check_ts"] >= last + wait), F.concat(sent, F.array(check))).otherwise(sent)

    none_yet = F.filter("checks", lambda check: check["check_ts"].isNull())
    sent = streaks.select("symbol", F.posexplode(F.aggregate("checks", none_yet, send)).alias("nth", "check"))
    return sent.select("symbol", (F.col("nth") + 1).cast("long").alias("notice_no"), "check.*").select(*NOTICE_COLUMNS)


def alert_notices(spark: SparkSession, data_dir: str, threshold: int = 3, cooldown_minutes: int = 30) -> DataFrame:
    """Notices about markets in lasting trouble, held back within a cooldown, with all facts needed to act."""
    return notices(health(Tables(spark, data_dir)), threshold, cooldown_minutes)


def warning_digests(h: DataFrame) -> DataFrame:
    """One message per run with results: totals, warning blocks in roster order, then price moves."""
    block = F.format_string(
        "%s (%s strikes): %s\n  %s", F.col("symbol"), F.col("strikes").cast("string"), F.col("actionable"), facts()
    )
    move = F.format_string(
        "%s %s%%",
        F.col("symbol"),
        F.concat(F.when(F.col("change_pct") > 0, F.lit("+")).otherwise(F.lit("")), _fmt(F.col("change_pct"), 2)),
    )
    g = h.groupBy("check_ts").agg(
        F.count("*").alias("checked"),
        F.count_if(F.col("status") == "Warning").alias("warnings"),
        F.array_sort(
            F.collect_list(F.when(F.col("status") == "Warning", F.struct(_roster_key().alias("k"), F.col("symbol"), block.alias("b"))))
        ).alias("_w"),
        F.array_sort(
            F.collect_list(F.when(F.col("change_pct").isNotNull(), F.struct(_roster_key().alias("k"), F.col("symbol"), move.alias("b"))))
        ).alias("_m"),
    )
    head = F.format_string(
        "Health check %s: %d markets checked, %d in warning.",
        utc_text(F.col("check_ts")),
        F.col("checked"),
        F.col("warnings"),
    )
    blocks = F.array_join(F.transform("_w", lambda x: x["b"]), "\n")
    moves = F.array_join(F.transform("_m", lambda x: x["b"]), "\n")
    message = F.concat_ws(
        "\n",
        head,
        F.when(F.size("_w") > 0, F.concat(F.lit("Warnings:\n"), blocks)),
        F.when(F.size("_m") > 0, F.concat(F.lit("Price moves:\n"), moves)),
    )
    return g.select(
        "check_ts",
        "checked",
        "warnings",
        F.transform("_w", lambda x: x["symbol"]).alias("warning_symbols"),
        F.transform("_m", lambda x: x["symbol"]).alias("move_symbols"),
        message.alias("message"),
    )


def warning_digest(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One message per run with results: totals, a block per warning market, then moves."""
    return warning_digests(health(Tables(spark, data_dir), cfg))


def spike_digests(h: DataFrame) -> DataFrame:
    """One message per run with results, listing tape spikes by market in roster order, or an all-clear.

    ``h`` holds health rows with their ``spiked`` hours.
    """
    spike = F.transform(
        "spiked",
        lambda x: F.struct(
            _roster_key().alias("k"),
            x["hour"].alias("hour"),
            F.col("symbol").alias("symbol"),
            x["trade_count"].alias("trade_count"),
            x["total_value"].alias("total_value"),
            x["currency"].alias("currency"),
        ),
    )
    j = h.groupBy("check_ts").agg(F.array_sort(F.flatten(F.collect_list(spike))).alias("_s"))
    spikes_col = F.transform(
        "_s",
        lambda x: F.struct(
            x["symbol"].alias("symbol"),
            x["hour"].alias("hour"),
            x["trade_count"].alias("trade_count"),
            x["total_value"].cast("decimal(38,2)").alias("total_value"),
        ),
    )
    lines = F.transform(
        "_s",
        lambda x: F.format_string(
            "%s %02d:00 %d trades %s%s",
            x["symbol"],
            x["hour"],
            x["trade_count"],
            x["currency"],
            F.format_number(x["total_value"], 2),
        ),
    )
    n = F.size(F.array_distinct(F.transform("_s", lambda x: x["symbol"])))
    message = F.when(
        F.size("_s") == 0,
        F.format_string("Volume check %s: no spike found.", utc_text(F.col("check_ts"))),
    ).otherwise(
        F.concat_ws(
            "\n",
            F.format_string("Volume check %s:", utc_text(F.col("check_ts"))),
            F.array_join(lines, "\n"),
            F.format_string("%d markets flagged.", n),
        )
    )
    return j.select("check_ts", n.cast("long").alias("spiked_markets"), spikes_col.alias("spikes"), message.alias("message"))


def spike_digest(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One message per run with results, listing spiked tape hours by market, or an all-clear."""
    return spike_digests(health_and_spikes(Tables(spark, data_dir), cfg))


NOTICE_COLUMNS = [
    "symbol",
    "check_ts",
    "notice_no",
    "strikes",
    "streak_start",
    "actionable",
    "current_spread",
    "target_spread",
    "percent_diff",
    "dws",
    "ask_layers",
    "bid_layers",
    "depth_125_text",
    "depth_150_text",
    "message",
]
SNAPSHOT_COLUMNS = [
    "ord",
    "symbol",
    "check_ts",
    "status",
    "issues",
    "strikes",
    "current_spread",
    "target_spread",
    "percent_diff",
    "ask_layers",
    "bid_layers",
    "dws",
    "depth_125_text",
    "depth_150_text",
    "imbalance_ratio",
    "heavier_side",
    "stale_ob_count",
]


def snapshot_of(h: DataFrame) -> DataFrame:
    """Health rows of the last run with any result, numbered in roster order.

    Each market's last row is found first, so the last run is sought among
    one row per market and ``h`` is read once.
    """
    columns = [name for name in SNAPSHOT_COLUMNS if name not in ("ord", "symbol")]
    last = h.groupBy("symbol").agg(F.max_by(F.struct(*columns, "roster_path", "roster_pos"), "check_ts").alias("row"))
    rows = last.select("symbol", "row.*").withColumn("_newest", F.max("check_ts").over(Window.partitionBy()))
    rows = rows.where(F.col("check_ts") == F.col("_newest"))
    return rows.withColumn("ord", F.row_number().over(Window.orderBy(_roster_key())).cast("int")).select(*SNAPSHOT_COLUMNS)


def latest_snapshot(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Health rows of the last run that had any result, in roster order."""
    return snapshot_of(health(Tables(spark, data_dir), cfg))


def market_cards(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Each market's day row with the latest snapshot's spread, depth, layers, imbalance and stale count."""
    t = Tables(spark, data_dir)
    day = _day_markets_with_last_status(history(t, cfg))
    snap = snapshot_of(health(t, cfg)).select(
        "symbol",
        "current_spread",
        "depth_125_text",
        "depth_150_text",
        "ask_layers",
        "bid_layers",
        "imbalance_ratio",
        "heavier_side",
        "stale_ob_count",
    )
    return day.join(snap, "symbol", "left").select(
        "log_date",
        "symbol",
        "last_status",
        "current_spread",
        "depth_125_text",
        "depth_150_text",
        "ask_layers",
        "bid_layers",
        "imbalance_ratio",
        "heavier_side",
        "stale_ob_count",
    )


def status_transitions(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Warning-entered, warning-cleared and scrape-failed events per market."""
    t = Tables(spark, data_dir)
    # successful and failed checks come from the same attempts, which are measured once
    attempts = written(attempt_books(t.books, cfg).select(*MEASURED_COLUMNS), "attempts")
    h = health_rows(attempts, t.roster_files, cfg)
    w = Window.partitionBy("symbol").orderBy("check_ts")
    prev = F.lag("status").over(w)
    d = h.select(*KEY, "status", "current_spread", "diff").withColumn("_prev", prev)
    entered = (F.col("status") == "Warning") & (F.col("_prev").isNull() | (F.col("_prev") != "Warning"))
    cleared = (F.col("status") == "Checked") & (F.col("_prev") == "Warning")
    ev = d.filter(entered | cleared).select(
        *KEY,
        F.when(entered, F.lit("WARNING_ENTERED")).otherwise(F.lit("WARNING_CLEARED")).alias("event_type"),
        F.col("current_spread").alias("spread"),
        "diff",
        F.when(entered, F.lit("Warning")).otherwise(F.lit("Healthy")).alias("status"),
    )
    failed = choose_valid(attempts, cfg).filter(~F.col("ok")).select(
        *KEY,
        F.lit("SCRAPE_FAILED").alias("event_type"),
        F.lit(None).cast("double").alias("spread"),
        F.lit(None).cast("double").alias("diff"),
        F.lit(None).cast("string").alias("status"),
    )
    return ev.unionByName(failed)


def warning_episodes(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Maximal runs of warning checks per market, with their clearing check."""
    h = health(Tables(spark, data_dir), cfg).select(*KEY, "status", "strikes")
    w = Window.partitionBy("symbol").orderBy("check_ts")
    d = h.withColumn("_next", F.lead("check_ts").over(w)).withColumn(
        "_grp", F.sum((F.col("status") != "Warning").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        d.filter(F.col("status") == "Warning")
        .groupBy("symbol", "_grp")
        .agg(
            F.min("check_ts").alias("start_ts"),
            F.max("check_ts").alias("end_ts"),
            F.max_by("_next", "check_ts").alias("cleared_ts"),
            F.count("*").alias("checks"),
            F.max("strikes").alias("max_strikes"),
        )
        .select("symbol", "start_ts", "end_ts", "cleared_ts", "checks", "max_strikes")
    )


# ---------------------------------------------------------------- sinks


def write_snapshot_csv(snapshot: DataFrame, path: str) -> None:
    """Overwrite the snapshot as one CSV file: nulls as N/A, infinity as inf."""
    out = snapshot.select(
        *[
            F.when(F.col(c) == float("inf"), F.lit("inf")).otherwise(F.col(c).cast("string")).alias(c)
            if c in ("imbalance_ratio", "dws")
            else F.col(c)
            for c in SNAPSHOT_COLUMNS
        ]
    )
    (
        out.coalesce(1)
        .sortWithinPartitions("ord")
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "N/A")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


SNAPSHOT_SCHEMA = (
    "ord int, symbol string, check_ts timestamp, status string, issues string, strikes bigint, "
    "current_spread double, target_spread double, percent_diff double, ask_layers bigint, bid_layers bigint, "
    "dws string, depth_125_text string, depth_150_text string, imbalance_ratio string, heavier_side string, "
    "stale_ob_count bigint"
)


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot written by :func:`write_snapshot_csv` back into typed rows."""
    d = (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .option("header", True)
        .option("nullValue", "N/A")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    numbers = {c: F.col(c).try_cast("double") for c in ("imbalance_ratio", "dws")}  # reads "inf" as well
    return d.withColumns(numbers).select(*SNAPSHOT_COLUMNS)


def market_health_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and week (starting Monday, local dates): checks by status and the healthy share."""
    h = history(Tables(spark, data_dir))
    g = h.groupBy("symbol", F.date_trunc("week", F.col("log_date")).cast("date").alias("week_start")).agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("status") == "CHECKED").alias("checked"),
        F.count_if(F.col("status") == "WARNING").alias("warning"),
        F.count_if(F.col("status") == "SKIPPED").alias("skipped"),
    )
    return g.withColumn(
        "healthy_share", F.try_divide(F.col("checked").cast("double"), (F.col("checked") + F.col("warning")).cast("double"))
    )


def spread_target_review(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per market and local day: how often the reported spread left its target band, and how often DWS confirmed it.

    Helps retune targets: a market whose spread is often off target but
    rarely confirmed has a target that is too tight.
    """
    h = health(Tables(spark, data_dir), cfg)
    return h.groupBy("symbol", local_date(F.col("check_ts"), cfg.offset_seconds).alias("log_date")).agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("diff").isNotNull()).alias("with_target"),
        F.count_if("anomaly").alias("off_target"),
        F.count_if("confirmed").alias("confirmed"),
        F.avg("diff").alias("avg_diff"),
        F.max(F.abs("diff")).alias("max_abs_diff"),
    )
