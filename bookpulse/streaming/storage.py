"""Where streaming jobs keep checkpoints, state and output tables.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own (as in tests); a cluster session without it is an
error, because executors could not share a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="bookpulse-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table below the checkpoint root, which is deleted when the application ends.

    For results that are needed twice and costly to compute; a lost executor
    then costs a reread.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder, or an empty DataFrame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files at ``path``.

    A trigger takes so many files if their number is given, else files of so
    many bytes in all, else all that are there. Each trigger
    costs some time whatever it reads, so the cut should follow the amount of
    data, not the number of files that it came in.
    """
    files = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        files = files.option("maxFilesPerTrigger", files_per_trigger)
    elif bytes_per_trigger is not None:
        files = files.option("maxBytesPerTrigger", bytes_per_trigger)
    return files.parquet(stream_source_path(path))


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source watches folders; a table stored as a single file is watched
    through a glob that matches exactly that file (a glob of a folder still
    names the folder, so paths on other file systems are safe too).
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")
