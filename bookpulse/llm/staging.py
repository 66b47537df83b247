"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.sources.tables import read_table
from bookpulse.streaming.storage import new_run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


class Staging:
    """Tables that one job writes and rereads instead of computing them again.

    A written table cuts the lineage: a lost executor costs a reread, not a
    new run of everything before it. Tables live in a folder of this job
    under ``spark.checkpoint.dir``; ``drop`` frees one early and the rest go
    when the Spark application ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._paths: dict[int, str] = {}
        self._count = 0
        self._files, root = self._file_system(self.root)
        self._files.deleteOnExit(root)

    def _file_system(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop_path

    def new_folder(self) -> str:
        """Path of a fresh folder below this job's own."""
        self._count += 1
        return f"{self.root}/{self._count}"

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table; shuffle files made on the way are freed."""
        path = self.new_folder()
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``write`` returned and nothing reads any more."""
        self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table))), True)
