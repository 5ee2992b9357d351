"""Run one job from the command line and store its result.

    spark-submit --py-files cardlake.zip cardlake/__main__.py billing_run /data/landed /data/out/billing_run
    python -m cardlake --list

The session comes from ``spark-submit`` (or a local one when run with
``python -m``); the result is written as Parquet (or ``--format``), replacing
the output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardlake.config import RECOMMENDED_CONF, ensure_checkpoint_dir
from cardlake.plans import jobs


def job_names() -> list[str]:
    return sorted(n[:-len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed <feed>.parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, noop)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    builder = SparkSession.builder.appName(f"cardlake-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = getattr(jobs, f"{args.job}_job")(spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
