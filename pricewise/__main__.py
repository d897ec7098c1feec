"""Command line: run a pricing job on a folder of raw inputs.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/pricewise \\
        -m pricewise refresh /data/pricing/2025-12

`refresh` runs the whole job (stored joined table, model, reports, CSV
export, the last two in the folder --output if given); any other job name from pricewise.jobs prints its first rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pricewise import jobs


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricewise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="'refresh' or one of: " + ", ".join(_job_names()))
    parser.add_argument("data_dir", help="folder with the five raw inputs, <table>.parquet or <table>.csv")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (a preview, not a cap)")
    parser.add_argument("--output", help="folder for the reports and the export of a refresh")
    args = parser.parse_args(argv)
    name = "full_refresh_run" if args.job == "refresh" else args.job
    if name not in _job_names():
        parser.error(f"unknown job {args.job!r}")
    if args.output and name != "full_refresh_run":
        parser.error("--output goes with refresh only")
    spark = SparkSession.builder.appName(f"pricewise-{args.job}").getOrCreate()
    options = {"output": args.output} if args.output else {}
    df = getattr(jobs, name)(spark, args.data_dir, **options)
    df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
