"""Run one job over a data folder and write its result.

    python -m tickframe --list
    python -m tickframe <job> --data <folder> --out <path> [--format parquet]

The data folder holds ``ticks``, ``trade_messages``, ``ema_documents``, ``books``
and ``book_changes`` as ``<name>.parquet``. Jobs that stage tables or run streams
use the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickframe.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job, or list the jobs."""
    parser = argparse.ArgumentParser(prog="python -m tickframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, (_, what) in sorted(JOBS.items()):
            print(f"{name:30s} {what}")
        return 0
    if args.job not in JOBS or not args.data or not args.out:
        parser.error("give a known job, --data and --out")
    spark = SparkSession.builder.appName(f"tickframe {args.job}").getOrCreate()
    job, _ = JOBS[args.job]
    job(spark, args.data).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
