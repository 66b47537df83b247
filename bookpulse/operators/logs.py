"""Daily status logs: reading wide legacy files, building the long log from
health results, and reading issue strings.

The long log has one row per (log_date, symbol, check_no) with the check's
status, local time, issue string and the day's depth so far. Legacy files
are wide CSV texts whose header names every column; each file is read with
its own header, so files of different widths and generations line up by
column name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.arrays import let
from bookpulse.functions.clock import local_date, local_time_text

LOG_COLUMNS = ["log_date", "symbol", "check_no", "status", "check_time", "issues", "depth"]

_STATUS_HEADER = r"^STATUS \(CHECK ([0-9]+)\)$"
# Severity ranks of issue tokens; any other severity ranks after these.
SEVERITY_ORDER = ["CRITICAL", "HIGH", "MEDIUM"]


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def pad_hms(t: Column) -> Column:
    """'2:11:47' -> '02:11:47'; already padded or empty text is kept."""
    return F.when(t.rlike(r"^[0-9]:[0-9]{2}:[0-9]{2}$"), F.concat(F.lit("0"), t)).otherwise(t)


def scan_wide_logs(log_files: DataFrame) -> DataFrame:
    """Long rows (path, log_date, symbol, check_no, status, check_time, issues, depth).

    The header of each file is split once; the column index of every
    ``STATUS``, ``TIME`` and ``ISSUES`` cell of check n is looked up by name
    and carried with the file's data lines, which are then exploded.
    """
    lines = F.filter(F.split(F.col("body"), "\r?\n"), lambda l: l != "")
    f = log_files.select("path", "log_date", lines.alias("_lines"))
    hdr = F.split(F.get(F.col("_lines"), 0), ",")

    def col_index(name: Column) -> Column:
        return F.array_position(hdr, name).cast("int")

    checks = F.transform(
        F.filter(hdr, lambda h: h.rlike(_STATUS_HEADER)),
        lambda h: let(
            F.regexp_extract(h, _STATUS_HEADER, 1),
            lambda n: F.struct(
                n.try_cast("int").alias("check_no"),
                col_index(h).alias("i_status"),
                col_index(F.concat(F.lit("TIME (CHECK "), n, F.lit(")"))).alias("i_time"),
                col_index(F.concat(F.lit("ISSUES (CHECK "), n, F.lit(")"))).alias("i_issues"),
            ),
        ),
    )
    f = f.select(
        "path",
        "log_date",
        checks.alias("_checks"),
        col_index(F.lit("Market")).alias("_i_market"),
        col_index(F.lit("DEPTH")).alias("_i_depth"),
        F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0))).alias("_rows"),
    )
    r = f.select("path", "log_date", "_checks", "_i_market", "_i_depth", F.explode("_rows").alias("_row"))
    r = r.select(
        "path", "log_date", "_checks", "_i_market", "_i_depth", F.split(F.col("_row"), ",", -1).alias("_cells")
    )

    def cell(i: Column) -> Column:
        return _blank_to_null(F.when(i > 0, F.try_element_at(F.col("_cells"), i)))

    c = r.select(
        "path",
        "log_date",
        cell(F.col("_i_market")).alias("symbol"),
        cell(F.col("_i_depth")).alias("depth"),
        F.explode("_checks").alias("_c"),
        "_cells",
    )
    return c.select(
        "path",
        "log_date",
        "symbol",
        F.col("_c.check_no").alias("check_no"),
        cell(F.col("_c.i_status")).alias("status"),
        pad_hms(cell(F.col("_c.i_time"))).alias("check_time"),
        cell(F.col("_c.i_issues")).alias("issues"),
        "depth",
    )


def check_numbers(checks: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Runs numbered from 1 within each local date, runs without results included."""
    d = checks.select("check_ts", local_date(F.col("check_ts"), cfg.offset_seconds).alias("log_date"))
    w = Window.partitionBy("log_date").orderBy("check_ts")
    return d.withColumn("check_no", F.row_number().over(w).cast("int"))


def build_daily_log(
    numbered_checks: DataFrame, listed: DataFrame, health: DataFrame, cfg: HealthConfig = DEFAULT
) -> DataFrame:
    """The long log from numbered runs, roster membership and health rows.

    ``listed``: (symbol, check_ts) in the roster in effect at each run;
    ``health``: (symbol, check_ts, status, issues, depth_125_text,
    depth_150_text) of successful checks. A market is logged on a date if it
    is listed at, or succeeds at, one of its runs; it then gets a row for
    every run of that date, blank (null status) before its first appearance
    and ``SKIPPED`` afterwards when it has no result.

    Both inputs are read once: their rows are grouped per (date, market)
    with the day's results collected (at most one per run of the day), and
    each row of the date's run grid looks its check up in that short list.
    """
    runs = numbered_checks.select("check_ts", "log_date", "check_no")
    result = F.struct(
        F.upper("status").alias("status"),
        local_time_text(F.col("check_ts"), cfg.offset_seconds).alias("check_time"),
        F.col("issues").alias("issues"),
        F.concat_ws(" / ", "depth_125_text", "depth_150_text").alias("depth"),
    )
    events = listed.select("symbol", "check_ts", F.lit(None).alias("_r")).unionByName(
        health.select("symbol", "check_ts", result.alias("_r"))
    )
    per_day = (
        events.join(runs, "check_ts")
        .groupBy("log_date", "symbol")
        .agg(
            F.min("check_no").alias("_first"),
            F.collect_list(F.when(F.col("_r").isNotNull(), F.struct(F.col("check_no").alias("n"), F.col("_r").alias("r")))).alias(
                "_ok"
            ),
        )
    )
    grid = per_day.join(runs.drop("check_ts"), "log_date")
    here = F.get(F.filter("_ok", lambda x: x["n"] == F.col("check_no")), 0)["r"]
    so_far = F.array_max(
        F.transform(
            F.filter("_ok", lambda x: x["n"] <= F.col("check_no")), lambda x: F.struct(x["n"].alias("n"), x["r"]["depth"].alias("d"))
        )
    )["d"]
    g = grid.withColumn("_here", here)
    status = F.coalesce(F.col("_here.status"), F.when(F.col("check_no") >= F.col("_first"), F.lit("SKIPPED")))
    return g.select(
        "log_date",
        "symbol",
        "check_no",
        status.alias("status"),
        F.col("_here.check_time").alias("check_time"),
        F.col("_here.issues").alias("issues"),
        so_far.alias("depth"),
    )


def merge_history(legacy: DataFrame, built: DataFrame) -> DataFrame:
    """Legacy rows followed by built rows; built wins a shared key, then the first path."""
    a = legacy.select(*LOG_COLUMNS, F.lit("legacy").alias("source"), F.col("path").alias("_path"))
    b = built.select(*LOG_COLUMNS, F.lit("built").alias("source"), F.lit(None).cast("string").alias("_path"))
    u = a.unionByName(b)
    w = Window.partitionBy("log_date", "symbol", "check_no").orderBy(
        F.when(F.col("source") == "built", 0).otherwise(1), F.col("_path").asc_nulls_first()
    )
    return u.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n", "_path")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(c, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def issue_tokens(issues: Column) -> Column:
    """Array of (position, code, severity) parsed from an issue string.

    Split on '|', drop parts without ':', split once on the first ':' and
    trim both halves.
    """
    parts = F.filter(F.split(issues, r"\|", -1), lambda p: p.contains(":"))
    return F.transform(
        parts,
        lambda p, i: F.struct(
            i.cast("int").alias("position"),
            strip_ws(F.substring_index(p, ":", 1)).alias("code"),
            strip_ws(F.regexp_extract(p, r"(?s)^[^:]*:(.*)$", 1)).alias("severity"),
        ),
    )


def severity_rank(sev: Column) -> Column:
    r = F.lit(len(SEVERITY_ORDER))
    for i, s in reversed(list(enumerate(SEVERITY_ORDER))):
        r = F.when(sev == s, F.lit(i)).otherwise(r)
    return r


def worst_of(issues: Column) -> Column:
    """Severity of the best-ranked token (first by position among equals), null if none."""
    ranked = F.transform(
        issue_tokens(issues),
        lambda t: F.struct(severity_rank(t["severity"]).alias("r"), t["position"].alias("p"), t["severity"].alias("s")),
    )
    return F.array_min(ranked)["s"]
