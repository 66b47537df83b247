"""Reading the raw input tables.

Inputs are Parquet tables named after what they hold (``captures``,
``checks``, ``trades``, ``roster_files``, ``log_files``, ``event_files``,
``state_files``) inside one folder given by the caller.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    @property
    def books(self) -> DataFrame:
        """Captures for jobs that need no more than what was measured on their books.

        That is the table ``measured_books`` where the folder has one (see
        :mod:`bookpulse.streaming.measured`), else the captures themselves.
        """
        try:
            return read_table(self.spark, self.data_dir, "measured_books")
        except AnalysisException:
            return self.captures

    def optional(self, name: str, schema: str) -> DataFrame:
        """The table, or an empty DataFrame of ``schema`` when the folder has none.

        Works for any file system Spark reads (the check is Spark's own
        path lookup, not the local disk).
        """
        try:
            return self.spark.read.parquet(table_path(self.data_dir, name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
