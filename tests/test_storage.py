"""Helpers for where jobs read and write: stream source paths, the
checkpoint root, and the per-date wide CSV export."""

from __future__ import annotations

import glob
import os

from bookpulse.plans import logs
from bookpulse.streaming.storage import checkpoint_root, new_run_dir, read_parquet_or_empty, stream_source_path


def test_stream_source_path(tmp_path):
    folder = tmp_path / "captures"
    folder.mkdir()
    assert stream_source_path(str(folder)) == str(folder)
    one = str(tmp_path / "captures.parquet")
    assert stream_source_path(one) == str(tmp_path / "[c]aptures.parquet")
    assert stream_source_path(str(tmp_path / "part-*.parquet")) == str(tmp_path / "part-*.parquet")


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_missing_folder_reads_as_empty(spark, tmp_path):
    df = read_parquet_or_empty(spark, str(tmp_path / "nothing"), "a int, b string")
    assert df.count() == 0 and df.columns == ["a", "b"]


def test_wide_csv_export_one_file_per_date(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    pivot = logs.pivot_log(logs.check_history(spark, d))
    out = str(tmp_path / "wide")
    logs.export_wide_csv(pivot, out)
    dates = {r.log_date.isoformat() for r in pivot.select("log_date").distinct().collect()}
    for day in dates:
        files = [f for f in glob.glob(os.path.join(out, f"log_date={day}", "*.txt"))]
        assert len(files) == 1
        header = open(files[0]).readline().strip().split(",")
        assert header[0] == "Market" and header[-1] == "DEPTH"
        nums = [int(h.split()[-1].rstrip(")")) for h in header if h.startswith("STATUS (CHECK")]
        assert nums == sorted(nums, reverse=True)
