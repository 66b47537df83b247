"""Market and run jobs: rosters in effect, market descriptions, run failures,
capture quality, skip streaks and market lifecycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import local_date
from bookpulse.operators.joins import by_day, with_days
from bookpulse.operators.markets import base_of, currency_sign, is_major, quote_of, spike_threshold
from bookpulse.operators.snapshots import valid_captures as choose_valid
from bookpulse.sources import roster as ro
from bookpulse.sources.tables import Tables


def market_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed roster version as ordered market rows with targets."""
    return ro.market_roster(Tables(spark, data_dir).roster_files)


def rejected_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster versions that failed to parse, with path, saved_at and reason."""
    return ro.rejected_rosters(Tables(spark, data_dir).roster_files)


def rosters_at(runs: DataFrame, roster_files: DataFrame, ts_col: str = "check_ts") -> DataFrame:
    """Markets in the roster in effect at each row of ``runs``.

    Versions are matched to runs by the day, so a run meets only the versions
    of its day; the entries then join on the version key. A symbol listed by several
    files takes its first entry in roster order (path, roster_pos); ``ord``
    numbers the run's markets in that order from 1.
    """
    versions = ro.roster_versions(roster_files).filter("ok").select("path", "saved_at")
    w = Window.partitionBy("path").orderBy("saved_at")
    versions = versions.withColumn("valid_to", F.lead("saved_at").over(w))
    matched = (
        with_days(runs.select(F.col(ts_col).alias("_ts")), "_ts")
        .join(by_day(versions, "saved_at", "valid_to"), "_day")
        .where((F.col("saved_at") <= F.col("_ts")) & (F.col("valid_to").isNull() | (F.col("_ts") < F.col("valid_to"))))
        .select("_ts", "path", "saved_at")
    )
    entries = ro.market_roster(roster_files).select("path", "saved_at", "roster_pos", "symbol", "target_spread")
    j = matched.join(entries, ["path", "saved_at"])
    first = Window.partitionBy("_ts", "symbol").orderBy("path", "roster_pos")
    j = j.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n")
    order = Window.partitionBy("_ts").orderBy("path", "roster_pos", "symbol")
    return j.select(
        F.col("_ts").alias(ts_col),
        "symbol",
        "path",
        "roster_pos",
        F.row_number().over(order).cast("int").alias("ord"),
        "target_spread",
        F.col("target_spread").isNull().alias("monitor_only"),
    )


def roster_at_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run, the configured markets with targets and roster order."""
    t = Tables(spark, data_dir)
    return rosters_at(t.checks, t.roster_files).select(
        "check_ts", "symbol", "path", "ord", "target_spread", "monitor_only"
    )


def market_symbols(t: Tables) -> DataFrame:
    """Distinct symbols of parsed rosters, captures and trades (each reduced before the union)."""
    return (
        ro.market_roster(t.roster_files).select("symbol")
        .unionByName(t.captures.select("symbol").distinct())
        .unionByName(t.trades.select("symbol").distinct())
        .distinct()
    )


def profile(symbols: DataFrame) -> DataFrame:
    s = F.col("symbol")
    return symbols.select(
        "symbol",
        base_of(s).alias("base"),
        quote_of(s).alias("quote"),
        is_major(s).alias("major"),
        spike_threshold(s).alias("spike_threshold"),
        currency_sign(s).alias("currency"),
    )


def market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, quote, currency sign, major flag and spike threshold per market."""
    return profile(market_symbols(Tables(spark, data_dir)))


def market_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each market was first and last listed, captured, checked and traded."""
    t = Tables(spark, data_dir)
    listed = ro.market_roster(t.roster_files).groupBy("symbol").agg(
        F.min("saved_at").alias("first_listed"), F.max("saved_at").alias("last_listed")
    )
    captured = t.captures.groupBy("symbol").agg(
        F.min("check_ts").alias("first_capture"), F.max("check_ts").alias("last_capture")
    )
    ok = choose_valid(t.books).filter("ok").groupBy("symbol").agg(
        F.min("check_ts").alias("first_ok"), F.max("check_ts").alias("last_ok")
    )
    traded = t.trades.groupBy("symbol").agg(F.min("ts").alias("first_trade"), F.max("ts").alias("last_trade"))
    out = listed
    for other in (captured, ok, traded):
        out = out.join(other, "symbol", "full")
    return out.select(
        "symbol", "first_listed", "last_listed", "first_capture", "last_capture",
        "first_ok", "last_ok", "first_trade", "last_trade",
    )


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs in which no market produced a usable capture."""
    t = Tables(spark, data_dir)
    ok_runs = choose_valid(t.books).filter("ok").select("check_ts").distinct()
    attempts = t.captures.select("symbol", "check_ts", "attempt").distinct()
    per_run = attempts.groupBy("check_ts").agg(
        F.countDistinct("symbol").alias("attempted"), F.count("*").alias("capture_rows")
    )
    return (
        t.checks.join(ok_runs, "check_ts", "left_anti")
        .join(per_run, "check_ts", "left")
        .select(
            "check_ts",
            "started_at",
            F.coalesce("attempted", F.lit(0)).cast("long").alias("attempted"),
            F.coalesce("capture_rows", F.lit(0)).cast("long").alias("capture_rows"),
        )
    )


def capture_quality(spark: SparkSession, data_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Per market and local day: runs, successes, skips, retries, repeated rows and empty panels."""
    t = Tables(spark, data_dir)
    c = t.captures
    per_attempt = c.groupBy("symbol", "check_ts", "attempt").agg(
        F.count("*").alias("_rows"), F.max(F.col("book_text").isNull().cast("int")).alias("_null_book")
    )
    per_run = per_attempt.groupBy("symbol", "check_ts").agg(
        F.sum(F.col("_rows") - 1).alias("_repeated"), F.sum("_null_book").alias("_null_books")
    )
    v = choose_valid(c).select("symbol", "check_ts", "ok", "attempt")
    j = per_run.join(v, ["symbol", "check_ts"])
    return j.groupBy("symbol", local_date(F.col("check_ts"), cfg.offset_seconds).alias("log_date")).agg(
        F.count("*").alias("runs"),
        F.count_if("ok").alias("succeeded"),
        F.count_if(~F.col("ok")).alias("skipped"),
        F.count_if(F.col("ok") & (F.col("attempt") > 1)).alias("retried"),
        F.sum("_repeated").cast("long").alias("repeated_rows"),
        F.sum("_null_books").cast("long").alias("null_books"),
    )


def skip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive configured checks at which a market could not be read.

    A skip is a configured run without success; only a configured run with
    success ends a sequence of them. The recovery is the next run at which the
    market succeeded, configured or not. One sort per market serves it all.
    """
    t = Tables(spark, data_dir)
    configured = rosters_at(t.checks, t.roster_files).select("symbol", "check_ts", F.lit(True).alias("configured"))
    ok = choose_valid(t.books).filter("ok").select("symbol", "check_ts", F.lit(True).alias("ok"))
    seq = configured.join(ok, ["symbol", "check_ts"], "full").select(
        "symbol", "check_ts", F.coalesce("ok", F.lit(False)).alias("ok"), F.coalesce("configured", F.lit(False)).alias("configured")
    )
    w = Window.partitionBy("symbol").orderBy("check_ts")
    ended = F.count_if(F.col("ok") & F.col("configured")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    next_ok = F.min(F.when(F.col("ok"), F.col("check_ts"))).over(w.rowsBetween(1, Window.unboundedFollowing))
    skips = seq.withColumns({"_ended": ended, "_next_ok": next_ok}).filter(~F.col("ok"))
    return skips.groupBy("symbol", "_ended").agg(
        F.min("check_ts").alias("first_ts"),
        F.max("check_ts").alias("last_ts"),
        F.count("*").alias("skips"),
        F.max_by("_next_ok", "check_ts").alias("recovered_ts"),
    ).drop("_ended")


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets added, removed or retargeted between consecutive parsed versions of each roster file.

    Each parsed version is paired with the previous parsed version of its
    file (malformed versions are skipped); the two versions' first entries
    per symbol are then compared with a full outer join on the version pair.
    """
    files = Tables(spark, data_dir).roster_files
    rows = ro.market_roster(files)
    first = Window.partitionBy("path", "saved_at", "symbol").orderBy("roster_pos")
    entries = rows.withColumn("_n", F.row_number().over(first)).filter("_n = 1").select(
        "path", "saved_at", "symbol", "target_spread"
    )
    versions = ro.roster_versions(files).filter("ok").select("path", "saved_at")  # an empty list is a version too
    w = Window.partitionBy("path").orderBy("saved_at")
    pairs = versions.withColumn("prev_at", F.lag("saved_at").over(w)).filter(F.col("prev_at").isNotNull())
    new = pairs.join(entries, ["path", "saved_at"]).select(
        "path", "saved_at", "symbol", F.col("target_spread").alias("new_target")
    )
    old = pairs.join(entries.withColumnRenamed("saved_at", "prev_at"), ["path", "prev_at"]).select(
        "path", "saved_at", "symbol", F.col("target_spread").alias("old_target")
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_target").eqNullSafe(F.col("new_target")), F.lit("target_changed"))
    )
    j = new.withColumn("_in_new", F.lit(True)).join(
        old.withColumn("_in_old", F.lit(True)), ["path", "saved_at", "symbol"], "full"
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "path", "saved_at", "symbol", "change", "old_target", "new_target"
    )


# DuckDB statements of what the roster jobs return; the tests compare each job
# with its statement.
PARSED_ROSTER_VERSIONS_SQL = """
    WITH v AS (SELECT DISTINCT path, saved_at, body FROM roster_files
               WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'),
         e AS (SELECT path, saved_at, CAST(body AS JSON) AS j,
                      unnest(range(CAST(json_array_length(CAST(body AS JSON)) AS BIGINT))) AS i FROM v),
         x AS (SELECT path, saved_at, i, json_extract(j, '$[' || i || ']') AS el FROM e),
         bad AS (SELECT DISTINCT path, saved_at FROM x
                 WHERE json_type(el) <> 'ARRAY' OR json_array_length(el) <> 2
                    OR json_type(el, '$[0]') <> 'VARCHAR'
                    OR json_type(el, '$[1]') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'))
    SELECT path, saved_at FROM v WHERE (path, saved_at) NOT IN (SELECT (path, saved_at) FROM bad)
"""

MARKET_ROSTER_SQL = f"""
WITH ok AS ({PARSED_ROSTER_VERSIONS_SQL}),
     e AS (SELECT r.path, r.saved_at, CAST(r.body AS JSON) AS j,
                  unnest(range(CAST(json_array_length(CAST(r.body AS JSON)) AS BIGINT))) AS i
           FROM (SELECT DISTINCT path, saved_at, body FROM roster_files) r
           JOIN ok ON r.path = ok.path AND r.saved_at = ok.saved_at)
SELECT path, saved_at, CAST(i AS INTEGER) AS roster_pos,
       json_extract_string(j, '$[' || i || '][0]') AS symbol,
       CAST(json_extract_string(j, '$[' || i || '][1]') AS DOUBLE) AS target_spread,
       json_extract_string(j, '$[' || i || '][1]') IS NULL AS monitor_only
FROM e
"""

ROSTER_AT_CHECKS_SQL = f"""
WITH ok AS ({PARSED_ROSTER_VERSIONS_SQL}),
     r AS ({MARKET_ROSTER_SQL}),
     eff AS (SELECT c.check_ts, ok.path, max(ok.saved_at) AS saved_at
             FROM checks c JOIN ok ON ok.saved_at <= c.check_ts GROUP BY 1, 2),
     ent AS (SELECT eff.check_ts, r.symbol, r.path, r.roster_pos, r.target_spread,
                    row_number() OVER (PARTITION BY eff.check_ts, r.symbol ORDER BY r.path, r.roster_pos) AS k
             FROM eff JOIN r ON r.path = eff.path AND r.saved_at = eff.saved_at)
SELECT check_ts, symbol, path,
       CAST(row_number() OVER (PARTITION BY check_ts ORDER BY path, roster_pos, symbol) AS INTEGER) AS ord,
       target_spread, target_spread IS NULL AS monitor_only
FROM ent WHERE k = 1
"""

MARKET_PROFILE_SQL = f"""
WITH r AS ({MARKET_ROSTER_SQL}),
     s AS (SELECT symbol FROM r UNION SELECT symbol FROM captures UNION SELECT symbol FROM trades)
SELECT symbol,
       split_part(symbol, '_', 1) AS base,
       regexp_extract(symbol, '([^_]*)$', 1) AS quote,
       upper(split_part(symbol, '_', 1)) IN ('BTC', 'ETH', 'SOL', 'USDC') AS major,
       CASE WHEN symbol = 'USDT_NGN' THEN 50000000.0
            WHEN suffix(symbol, '_NGN') THEN
                 CASE WHEN upper(split_part(symbol, '_', 1)) IN ('BTC', 'ETH', 'SOL', 'USDC') THEN 50000000.0 ELSE 5000000.0 END
            WHEN suffix(symbol, '_GHS') THEN 60000.0
            WHEN symbol = 'CNGN_USDT' THEN NULL
            WHEN upper(split_part(symbol, '_', 1)) IN ('BTC', 'ETH', 'SOL', 'USDC') THEN 100000.0
            ELSE 5000.0 END AS spike_threshold,
       CASE upper(regexp_extract(symbol, '([^_]*)$', 1)) WHEN 'NGN' THEN '₦' WHEN 'GHS' THEN '₵' ELSE '$' END AS currency
FROM s
"""
