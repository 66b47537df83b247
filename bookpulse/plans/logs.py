"""Status-log jobs: legacy imports, the built daily log, the merged history,
issue rows, severities and the event log; plus the log sinks.

Each query function takes a Spark session and the folder holding the input
tables and returns a DataFrame; sinks take a DataFrame and an output path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.operators import logs as lg
from bookpulse.operators.rules import issue_label
from bookpulse.operators.snapshots import valid_captures
from bookpulse.plans.health import health_check_history as health_table
from bookpulse.plans.markets import rosters_at
from bookpulse.sources.events import parse_event_files
from bookpulse.sources.tables import Tables


def daily_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy wide daily logs as long rows per file, market and check."""
    return lg.scan_wide_logs(Tables(spark, data_dir).log_files)


def event_log_scan(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Status-event files as typed events, quoted multi-line notes included."""
    return parse_event_files(Tables(spark, data_dir).event_files, cfg)


def build_log(captures: DataFrame, roster_files: DataFrame, checks: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """The long daily log built from raw captures, rosters and runs."""
    health = health_table(captures, roster_files, cfg)
    listed = rosters_at(checks, roster_files).select("symbol", "check_ts")
    return lg.build_daily_log(lg.check_numbers(checks, cfg), listed, health, cfg)


def daily_log_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged market with a row for every run of its local day."""
    t = Tables(spark, data_dir)
    return build_log(t.books, t.roster_files, t.checks)


def history(t: Tables, cfg: HealthConfig = DEFAULT) -> DataFrame:
    legacy = lg.scan_wide_logs(t.log_files)
    built = build_log(t.books, t.roster_files, t.checks, cfg)
    return lg.merge_history(legacy, built)


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported legacy logs followed by logs built from captures; built rows win."""
    return history(Tables(spark, data_dir))


def log_dates(spark: SparkSession, data_dir: str, today: str | None = None) -> DataFrame:
    """Dates with a status log, newest first; today's date (if logged) or the newest is the default.

    ``today`` is an ISO date given by the caller (the job reads no clock);
    without it the newest date is the default.
    """
    t = Tables(spark, data_dir)
    # a date has a log if a market was listed or read at one of its runs
    listed = rosters_at(t.checks, t.roster_files).select("check_ts")
    read = valid_captures(t.books).where("ok").select("check_ts")
    logged = listed.unionByName(read).distinct().join(lg.check_numbers(t.checks), "check_ts")
    d = lg.scan_wide_logs(t.log_files).select("log_date").unionByName(logged.select("log_date")).distinct()
    d = d.withColumn("_newest", F.max("log_date").over(Window.partitionBy()))
    if today is None:
        has_today = F.lit(False)
        today_col = F.lit(None).cast("date")
    else:
        today_col = F.lit(today).cast("date")
        has_today = F.max((F.col("log_date") == today_col).cast("int")).over(Window.partitionBy()) == 1
    default = F.when(has_today, F.col("log_date") == today_col).otherwise(F.col("log_date") == F.col("_newest"))
    return d.select("log_date", default.alias("is_default")).orderBy(F.col("log_date").desc())


def check_numbers_of_date(pivoted: DataFrame) -> Column:
    """Every check number that a market of the date has, ascending."""
    of_market = F.transform("checks", lambda c: c["check_no"])
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(of_market).over(Window.partitionBy("log_date")))))


def pivot_log(h: DataFrame) -> DataFrame:
    """One row per (log_date, symbol): all checks of the date in order and the day's last depth.

    A check that the market has no row for is there with nulls.
    """
    own = h.groupBy("log_date", "symbol").agg(
        F.collect_list(F.struct("check_no", "status", "check_time", "issues")).alias("checks"),
        F.max_by("depth", F.when(F.col("depth").isNotNull(), F.col("check_no"))).alias("depth"),
    )
    by_no = F.map_from_entries(F.transform("checks", lambda c: F.struct(c["check_no"], c)))

    def check(number: Column) -> Column:
        own_check = F.try_element_at(by_no, number)
        return F.struct(number.alias("check_no"), *(own_check[c].alias(c) for c in ("status", "check_time", "issues")))

    return own.withColumn("_numbers", check_numbers_of_date(own)).select(
        "log_date", "symbol", F.transform("_numbers", check).alias("checks"), "depth"
    )


def daily_log_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-by-check matrix of each day's log, oldest check first, with the last depth."""
    return pivot_log(history(Tables(spark, data_dir)))


def issue_rows_of(h: DataFrame) -> DataFrame:
    e = h.filter(F.col("issues").isNotNull()).select(
        "log_date", "symbol", "check_no", F.explode(lg.issue_tokens(F.col("issues"))).alias("t")
    )
    return e.select(
        "log_date",
        "symbol",
        "check_no",
        F.col("t.position").alias("position"),
        F.col("t.code").alias("code"),
        F.col("t.severity").alias("severity"),
        issue_label(F.col("t.code")).alias("label"),
    )


def issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged issue token, in order, repeats kept, with a readable label."""
    return issue_rows_of(history(Tables(spark, data_dir)))


def with_worst(h: DataFrame) -> DataFrame:
    return h.withColumn("worst", lg.worst_of(F.col("issues")))


def worst_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most severe issue of each logged check (null when it has none)."""
    return with_worst(history(Tables(spark, data_dir))).select("log_date", "symbol", "check_no", "worst")


# ---------------------------------------------------------------- sinks


def write_long_log(log: DataFrame, path: str) -> None:
    """Write the long log partitioned by log_date; rewriting a date replaces only that date."""
    (
        log.repartition("log_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .parquet(path)
    )


def wide_csv_lines(pivoted: DataFrame, newest_first: bool = False) -> DataFrame:
    """The lines of each log_date in the wide layout (Market, STATUS/TIME/ISSUES per check, DEPTH).

    The header has a null ``symbol``, so it comes first in the order of symbols.

    The header names the check numbers that the date has, gaps included;
    cells are written without quoting and nulls as empty cells.
    """
    p = pivoted.withColumn("_numbers", check_numbers_of_date(pivoted))
    nums = F.reverse("_numbers") if newest_first else F.col("_numbers")
    header = F.concat_ws(
        ",",
        F.lit("Market"),
        F.array_join(
            F.transform(
                nums,
                lambda k: F.format_string("STATUS (CHECK %d),TIME (CHECK %d),ISSUES (CHECK %d)", k, k, k),
            ),
            ",",
        ),
        F.lit("DEPTH"),
    )
    by_no = F.map_from_entries(F.transform(F.col("checks"), lambda c: F.struct(c["check_no"], c)))

    def cells(k):
        c = F.try_element_at(by_no, k)
        return F.concat_ws(
            ",",
            F.coalesce(c["status"], F.lit("")),
            F.coalesce(c["check_time"], F.lit("")),
            F.coalesce(c["issues"], F.lit("")),
        )

    line = F.concat_ws(
        ",", F.col("symbol"), F.array_join(F.transform(nums, cells), ","), F.coalesce(F.col("depth"), F.lit(""))
    )
    headers = p.select("log_date", F.lit(None).cast("string").alias("symbol"), header.alias("line")).distinct()
    return headers.unionByName(p.select("log_date", "symbol", line.alias("line")))


def export_wide_csv(pivoted: DataFrame, path: str, newest_first: bool = True) -> None:
    """Write each date's wide log as one CSV text file under ``path/log_date=…``, a line for each market.

    The lines of a date are sorted on disk if need be and written one after
    another, so no day is held whole.
    """
    (
        wide_csv_lines(pivoted, newest_first)
        .repartition("log_date")
        .sortWithinPartitions("log_date", "symbol")
        .select("log_date", "line")
        .write.mode("overwrite")
        .partitionBy("log_date")
        .text(path)
    )
