"""Matching moments with the intervals they lie in, as an equality join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for the days of an interval that hasn't ended.
OPEN = -1


def day_of(ts: Column) -> Column:
    """Number of the UTC day that a timestamp lies in."""
    return F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")


def by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Intervals with a row for each UTC day that they touch (``_day``), or one if they are still open."""
    days = F.when(F.col(end).isNull(), F.array(F.lit(OPEN))).otherwise(F.sequence(day_of(F.col(start)), day_of(F.col(end))))
    return intervals.withColumn("_day", F.explode(days))


def with_days(moments: DataFrame, ts: str) -> DataFrame:
    """Moments with the two values of ``_day`` under which an interval around them can be found."""
    return moments.withColumn("_day", F.explode(F.array(day_of(F.col(ts)), F.lit(OPEN))))
