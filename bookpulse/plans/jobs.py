"""The whole health job with its outputs, as a data team would schedule it.

``run_health_job`` reads one input folder and writes, under an output
folder: the health table partitioned by local date, the long daily log, the
latest snapshot (CSV), the exported per-market state (JSON), the alert feed,
and the rejected roster versions and captures. Every output is replaced on a
rerun (per date for the partitioned tables), never appended to.

The evaluated health rows feed five outputs, so they are persisted for the
duration of the job and released at the end.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import local_date
from bookpulse.operators import logs as lg
from bookpulse.operators.snapshots import quarantined_captures, snapshots
from bookpulse.plans.health import HEALTH_COLUMNS, evaluate, present
from bookpulse.plans.logs import write_long_log
from bookpulse.plans.markets import rejected_rosters, rosters_at
from bookpulse.plans.reports import alerts, snapshot_of, write_snapshot_csv
from bookpulse.plans.state import final_state, write_state_file
from bookpulse.sources.tables import Tables


def _replace_dates(df: DataFrame, path: str) -> None:
    write_long_log(df, path)


def run_health_job(spark: SparkSession, data_dir: str, out_dir: str, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Run the health job over a folder of inputs and write all of its outputs.

    Returns the health table as written (read back from ``out_dir``).
    """
    t = Tables(spark, data_dir)
    rows = present(evaluate(snapshots(t.books, cfg), t.roster_files, cfg)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        health = rows.select(*HEALTH_COLUMNS).withColumn(
            "log_date", local_date(F.col("check_ts"), cfg.offset_seconds)
        )
        _replace_dates(health, os.path.join(out_dir, "health"))

        listed = rosters_at(t.checks, t.roster_files).select("symbol", "check_ts")
        log = lg.build_daily_log(lg.check_numbers(t.checks, cfg), listed, rows, cfg)
        write_long_log(log, os.path.join(out_dir, "daily_log"))

        write_snapshot_csv(snapshot_of(rows), os.path.join(out_dir, "latest_snapshot"))
        write_state_file(final_state(rows), os.path.join(out_dir, "state"), cfg)
        alerts(rows).write.mode("overwrite").parquet(os.path.join(out_dir, "alerts"))
        rejected_rosters(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_rosters"))
        quarantined_captures(t.books, cfg).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_captures"))
    finally:
        rows.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "health"))
