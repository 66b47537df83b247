"""Session settings the jobs are designed for.

Adaptive query execution re-plans joins and shuffle partitions from the
sizes measured at run time: it broadcasts a join side only when it is
measured under the threshold (and shuffles otherwise), coalesces small
shuffle partitions and splits skewed ones. File and shuffle partitions are
sized so that a task's input fits comfortably in executor memory; capture
panels are large strings, so file splits are kept at 64 MB.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def builder_with_recommended_conf(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` (and a shuffle partition count, if given) to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
