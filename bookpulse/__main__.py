"""Command line: run the scheduled health job, or any single job, over a folder of inputs.

    python -m bookpulse health INPUT_DIR OUTPUT_DIR
    python -m bookpulse job MODULE.NAME INPUT_DIR OUTPUT_DIR

``job`` runs one function of ``bookpulse.plans`` (for example
``reports.daily_summary``) and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from bookpulse.session import builder_with_recommended_conf


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bookpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    h = sub.add_parser("health", help="run the health job and write all of its outputs")
    h.add_argument("input_dir")
    h.add_argument("output_dir")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name", help="MODULE.FUNCTION of bookpulse.plans, e.g. reports.daily_summary")
    j.add_argument("input_dir")
    j.add_argument("output_dir")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("bookpulse").config("spark.ui.enabled", "false")
    spark = builder_with_recommended_conf(builder).getOrCreate()
    if args.command == "health":
        from bookpulse.plans.jobs import run_health_job

        run_health_job(spark, args.input_dir, args.output_dir)
    else:
        module, _, fn = args.name.rpartition(".")
        job = getattr(importlib.import_module(f"bookpulse.plans.{module}"), fn)
        job(spark, args.input_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
