"""Status history from folders of daily logs and event logs, each new file read once.

The files are the source: wide daily logs of any width and either generation,
and event logs with quoted multi-line notes. A file stream finds those that
came since the last run and remembers them in its checkpoint, so a stop neither
loses nor repeats a record. Both kinds are kept as typed tables, and together
they give one timeline for each market.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import local_text_to_utc
from bookpulse.operators.logs import scan_wide_logs
from bookpulse.sources.events import parse_event_files
from bookpulse.streaming.storage import read_parquet_or_empty

FILE_SCHEMA = "path string, log_date date, body string"
#: The date of a daily log is the first in its file's name.
DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$"


@dataclass(frozen=True)
class HistoryTables:
    """Folders of what was imported."""

    root: str

    @property
    def logs(self) -> str:
        return f"{self.root}/logs"

    @property
    def events(self) -> str:
        return f"{self.root}/events"


def path_below(folder: str) -> Column:
    """The path of the file that a row was read from, below ``folder``."""
    # file names come as part of an address, where a plus stands for itself
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    start = urlparse(folder).path.rstrip("/") + "/"
    return F.substr(name, F.locate(start, name) + len(start))


def import_files(
    spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame], table: str, files_per_trigger: int = 1_000
) -> None:
    """Parse the files that came into ``folder``, or a folder in it, since the last call, and add them to ``table``."""
    files = (
        spark.readStream.format("text")
        .options(wholetext=True, recursiveFileLookup=True, maxFilesPerTrigger=files_per_trigger)
        .load(folder)
        .select(path_below(folder).alias("path"), F.col("value").alias("body"))
        .select("path", F.regexp_extract("path", DATE, 1).try_cast("date").alias("log_date"), "body")
    )

    def add(batch: DataFrame, batch_id: int) -> None:  # a repeated trigger replaces what it wrote before
        parse(batch).write.mode("overwrite").parquet(f"{table}/rows/batch_id={batch_id}")

    query = (
        files.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{table}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def import_history(
    spark: SparkSession,
    logs_folder: str,
    events_folder: str,
    tables: HistoryTables,
    cfg: HealthConfig = DEFAULT,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Import new daily logs and event logs, and return the whole timeline (see :func:`timeline`)."""
    import_files(spark, logs_folder, scan_wide_logs, tables.logs, files_per_trigger)
    import_files(spark, events_folder, lambda files: parse_event_files(files, cfg), tables.events, files_per_trigger)
    return timeline(*read_history(spark, tables), cfg)


def read_history(spark: SparkSession, tables: HistoryTables) -> tuple[DataFrame, DataFrame]:
    """The imported rows of daily logs and of event logs, with all of their columns."""
    none = spark.createDataFrame([], FILE_SCHEMA)
    found = []
    for table, parse in ((tables.logs, scan_wide_logs), (tables.events, parse_event_files)):
        columns = parse(none).schema
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in columns)
        found.append(read_parquet_or_empty(spark, f"{table}/rows", schema).select(columns.names))
    return found[0], found[1]


def timeline(logs: DataFrame, events: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Logged checks and events in one form: kind, path, symbol, no, at (UTC), state and detail.

    A check is at its local time of its log's date; without a time its place
    in time is unknown. Blank checks have no state.
    """
    at = local_text_to_utc(F.concat_ws(" ", F.col("log_date").cast("string"), "check_time"), cfg.offset_seconds)
    checks = logs.select(
        F.lit("check").alias("kind"),
        "path",
        "symbol",
        F.col("check_no").alias("no"),
        F.when(F.col("check_time").isNotNull(), at).alias("at"),
        F.col("status").alias("state"),
        F.col("issues").alias("detail"),
    )
    return checks.unionByName(
        events.select(
            F.lit("event").alias("kind"),
            "path",
            "symbol",
            F.col("row_no").alias("no"),
            F.col("timestamp").alias("at"),
            F.col("event_type").alias("state"),
            F.col("notes").alias("detail"),
        )
    )
