"""The next row of a table in the order of a key, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.staging import Staging


def with_next(keys: DataFrame, key: str, staging: Staging) -> DataFrame:
    """Each key with the one that follows it (``next``); the first follows the last.

    The keys are dealt into ranges of about equal size. Only the first key of
    each range passes between ranges, so no task sorts the whole table.
    """
    ranges = staging.write(keys.select(key).repartitionByRange(key).withColumn("range", F.spark_partition_id()))
    firsts = ranges.groupBy("range").agg(F.min(key).alias("first"))
    order = Window.orderBy("range")  # a row per range
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = firsts.select(
        "range", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("after_range")
    )
    within = F.lead(key).over(Window.partitionBy("range").orderBy(key))
    return (
        ranges.withColumn("next", within)
        .join(follows, "range")
        .select(key, F.coalesce("next", "after_range").alias("next"))
    )
