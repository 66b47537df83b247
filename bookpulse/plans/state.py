"""Per-market state: import and export of state files, resuming the health
job from saved state, and streaks rebuilt from legacy logs.

Resuming adds one seed row per stored market before its first new check;
the history windows then continue the stored price, stale run and strike
streak exactly as if the earlier checks were part of the input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.operators import logs as lg
from bookpulse.operators.snapshots import snapshots
from bookpulse.plans.health import evaluate, present
from bookpulse.sources.state import STATE_COLUMNS, parse_state_files, state_document
from bookpulse.sources.tables import Tables

STATE_FILE_SCHEMA = "path string, saved_at timestamp, body string"


def state_files_or_empty(t: Tables) -> DataFrame:
    """The saved state files; a missing table means empty state."""
    return t.optional("state_files", STATE_FILE_SCHEMA)


def market_state_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved per-market state files as typed rows (none when there is no file)."""
    return parse_state_files(state_files_or_empty(Tables(spark, data_dir)))


def final_state(h: DataFrame) -> DataFrame:
    """Each market's state after its last successful check, from evaluated health rows."""
    s = F.struct(
        F.col("check_ts").alias("last_check_ts"),
        F.col("strikes").alias("consecutive"),
        F.col("streak_start").alias("start_time"),
        F.col("display_price").alias("last_mid_price"),
        F.col("stale_ob_count"),
        F.col("ba_p"),
        F.col("ba_a"),
        F.col("bb_p"),
        F.col("bb_a"),
    )
    g = h.groupBy("symbol").agg(F.max_by(s, "check_ts").alias("s"))
    return g.select("symbol", "s.last_check_ts", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])


def market_state_export(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Each market's state after its last successful check."""
    t = Tables(spark, data_dir)
    return final_state(evaluate(snapshots(t.books, cfg), t.roster_files, cfg))


def write_state_file(state: DataFrame, path: str, cfg: HealthConfig = DEFAULT) -> None:
    """Write the state as one JSON object keyed by symbol (one text file)."""
    state_document(state, cfg).coalesce(1).write.mode("overwrite").text(path)


def read_state_file(spark: SparkSession, path: str, saved_at: str) -> DataFrame:
    """Read a state file written by :func:`write_state_file` as typed rows.

    A missing file means empty state.
    """
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return parse_state_files(spark.createDataFrame([], STATE_FILE_SCHEMA))
    body = text.select(
        F.lit(path).alias("path"), F.lit(saved_at).cast("timestamp").alias("saved_at"), F.col("value").alias("body")
    )
    return parse_state_files(body)


def seeds_from_state(state: DataFrame) -> DataFrame:
    """One seed row per stored market, placed at the state's saved_at.

    The seed carries the stored displayed price and top of book, and starts
    the stale run at the stored position and the strike streak at the stored
    count and start time.
    """
    return state.select(
        "symbol",
        F.col("saved_at").alias("check_ts"),
        F.col("saved_at").alias("captured_at"),
        F.col("last_mid_price").alias("display_price"),
        "ba_p",
        "ba_a",
        "bb_p",
        "bb_a",
        (F.coalesce("consecutive", F.lit(0)) > 0).alias("bad"),
        F.lit(True).alias("_seed"),
        F.coalesce("stale_ob_count", F.lit(0)).cast("long").alias("_stale_base"),
        F.coalesce("consecutive", F.lit(0)).cast("long").alias("_strike_base"),
        F.col("start_time").alias("_streak_from"),
    )


def resume(
    captures: DataFrame, roster_files: DataFrame, state: DataFrame, since: datetime | None, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """Evaluated and presented health rows of checks after ``since``, continuing the state saved then.

    ``state`` holds the rows of one state file (see :func:`parse_state_files`),
    none if it lists no market. Without ``since`` all checks are processed.
    As a literal it reaches the capture scan as a pushed filter.
    """
    c = captures if since is None else captures.filter(F.col("check_ts") > F.lit(since))
    return present(evaluate(snapshots(c, cfg), roster_files, cfg, seeds=seeds_from_state(state)))


def health_check_resumed(
    spark: SparkSession, data_dir: str, state_path: str | None = None, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """Health checks after a saved state, continuing its streaks, stale counts and prices.

    The state is the latest of the saved files, or of those at ``state_path``.
    """
    t = Tables(spark, data_dir)
    files = state_files_or_empty(t)
    if state_path is not None:
        files = files.where(F.col("path") == state_path)
    latest = files.select("path", "saved_at").orderBy(F.desc("saved_at"), F.desc("path")).first()
    if latest is not None:
        files = files.where((F.col("path") == latest["path"]) & (F.col("saved_at") == latest["saved_at"]))
    r = resume(t.books, t.roster_files, parse_state_files(files), latest and latest["saved_at"], cfg)
    return r.select(
        "symbol", "check_ts", "status", "issues", "strikes", "streak_start", "stale_ob_count",
        F.col("change_pct").alias("price_move_pct"),
    )


def legacy_rows(log_files: DataFrame) -> DataFrame:
    """Legacy log rows, one per (log_date, symbol, check_no): the first path wins."""
    r = lg.scan_wide_logs(log_files)
    w = Window.partitionBy("log_date", "symbol", "check_no").orderBy("path")
    return r.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def trailing_warnings(rows: DataFrame) -> DataFrame:
    """Per symbol, the trailing run of WARNING rows; SKIPPED and blank rows are ignored."""
    counted = rows.filter(F.col("status").isNotNull() & (F.col("status") != "SKIPPED")).select(
        "symbol", F.struct("log_date", "check_no").alias("k"), "status"
    )
    ends = counted.groupBy("symbol").agg(
        F.max("k").alias("_last"), F.max(F.when(F.col("status") != "WARNING", F.col("k"))).alias("_clean")
    )
    j = counted.join(ends, "symbol")
    return j.groupBy("symbol").agg(
        F.count_if(F.col("_clean").isNull() | (F.col("k") > F.col("_clean"))).alias("warn_streak"),
        F.first("_last").alias("_last"),
    ).select("symbol", "warn_streak", F.col("_last.log_date").alias("last_date"), F.col("_last.check_no").alias("last_check_no"))


def legacy_strike_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's trailing run of warnings at the end of the legacy logs."""
    return trailing_warnings(legacy_rows(Tables(spark, data_dir).log_files))


def state_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored streaks of the latest state file listing each market against legacy-log streaks."""
    t = Tables(spark, data_dir)
    st = parse_state_files(state_files_or_empty(t))
    stored = st.groupBy("symbol").agg(F.max_by("consecutive", "saved_at").alias("stored_consecutive"))
    rebuilt = trailing_warnings(legacy_rows(t.log_files)).select("symbol", F.col("warn_streak").alias("rebuilt"))
    j = stored.join(rebuilt, "symbol", "full")
    return j.select(
        "symbol",
        "stored_consecutive",
        "rebuilt",
        F.coalesce(F.col("stored_consecutive") == F.col("rebuilt"), F.lit(False)).alias("match"),
    )


def run_resumed_job(
    spark: SparkSession, data_dir: str, state_path: str, saved_at: str, out_dir: str, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """Resume health checks from a state file and export the new final state.

    Reads the state file at ``state_path`` (saved at ``saved_at``; a missing
    file means empty state), evaluates the checks after it, writes their
    health rows under ``out_dir/health`` and the new state file under
    ``out_dir/state``. Markets without a later check keep their stored
    state. Returns the health rows as written.
    """
    t = Tables(spark, data_dir)
    stored = read_state_file(spark, state_path, saved_at)
    since = spark.sql("SELECT CAST(:at AS TIMESTAMP) AS at", {"at": saved_at}).first()["at"]
    rows = resume(t.books, t.roster_files, stored, since, cfg)
    rows.select("symbol", "check_ts", "status", "issues", "strikes", "streak_start", "stale_ob_count", "change_pct").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/health")
    new = final_state(rows)
    kept = stored.select(
        "symbol", F.lit(None).cast("timestamp").alias("last_check_ts"), *STATE_COLUMNS
    ).join(new.select("symbol"), "symbol", "left_anti")
    write_state_file(new.unionByName(kept), f"{out_dir}/state", cfg)
    return spark.read.parquet(f"{out_dir}/health")
