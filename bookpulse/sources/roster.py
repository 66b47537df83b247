"""Market roster: saved versions of the configuration files.

Each version is a JSON list of ``[symbol, target_spread]``. A null target
means the market is monitored only; list order is the roster order. A version
that is not a list of two-element ``[string, number-or-null]`` arrays is
rejected as a whole and never takes effect.

The roster *in effect* at time t is, for each file, its latest parsed
version saved at or before t, united over files. A market's target at t is
that of its first entry in roster order (path, then position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One compact JSON element: a string and a number or null.
# Repeats are possessive: giving back characters would take a stack frame for each of a long string.
_ENTRY = r'^\["(?:[^"\\]++|\\.)*+",(null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\]$'
_JSON_WS = r"^[ \t\n\r]+|[ \t\n\r]+$"


def roster_versions(roster_files: DataFrame) -> DataFrame:
    """One row per distinct (path, saved_at): ``ok`` and, if ok, its entries."""
    files = roster_files.dropDuplicates(["path", "saved_at"])
    body = F.regexp_replace("body", _JSON_WS, "")
    raw = F.from_json(body, "array<string>")
    elems_ok = F.forall(raw, lambda e: e.rlike(_ENTRY))
    ok = raw.isNotNull() & body.startswith("[") & body.endswith("]") & elems_ok
    entries = F.transform(
        raw,
        lambda e, i: F.struct(
            i.cast("int").alias("roster_pos"),
            F.get(F.from_json(e, "array<string>"), 0).alias("symbol"),
            F.get(F.from_json(e, "array<string>"), 1).try_cast("double").alias("target_spread"),
        ),
    )
    return files.select(
        "path",
        "saved_at",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, entries).alias("entries"),
        F.when(raw.isNull(), F.lit("not a JSON list"))
        .when(~F.coalesce(ok, F.lit(False)), F.lit("entry is not [symbol, number or null]"))
        .alias("reason"),
    )


def market_roster(roster_files: DataFrame) -> DataFrame:
    """Every parsed roster version as ordered market rows."""
    v = roster_versions(roster_files).filter("ok")
    e = v.select("path", "saved_at", F.explode("entries").alias("e"))
    return e.select(
        "path",
        "saved_at",
        F.col("e.roster_pos").alias("roster_pos"),
        F.col("e.symbol").alias("symbol"),
        F.col("e.target_spread").alias("target_spread"),
        F.col("e.target_spread").isNull().alias("monitor_only"),
    )


def rejected_rosters(roster_files: DataFrame) -> DataFrame:
    """Roster versions that failed to parse, with the reason."""
    return roster_versions(roster_files).filter(~F.col("ok")).select("path", "saved_at", "reason")


def roster_intervals(roster_files: DataFrame) -> DataFrame:
    """Entries of parsed versions with the interval in which they are in effect.

    ``valid_from`` is the version's saved_at; ``valid_to`` the saved_at of the
    next parsed version of the same file (null while still current). Only
    the first entry of a symbol within a version is kept.
    """
    versions = roster_versions(roster_files).filter("ok").select("path", "saved_at", "entries")
    w = Window.partitionBy("path").orderBy("saved_at")
    versions = versions.withColumn("valid_to", F.lead("saved_at").over(w))
    e = versions.select(
        "path",
        F.col("saved_at").alias("valid_from"),
        "valid_to",
        F.posexplode("entries").alias("_i", "e"),
    ).select(
        "path",
        "valid_from",
        "valid_to",
        F.col("e.roster_pos").alias("roster_pos"),
        F.col("e.symbol").alias("symbol"),
        F.col("e.target_spread").alias("target_spread"),
    )
    first = Window.partitionBy("path", "valid_from", "symbol").orderBy("roster_pos")
    return e.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n")
