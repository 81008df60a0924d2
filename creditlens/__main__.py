"""Command line: run one named job over a data folder.

    python -m creditlens <job> <data_dir> [--show N] [--write PATH] [--master local[8]]
    python -m creditlens --list
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    from creditlens.plans.registry import JOBS

    parser = argparse.ArgumentParser(prog="python -m creditlens", description="Run a creditlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--write", help="write the result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        lines = []
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            lines.append(f"{name:32s} {doc[0] if doc else ''}")
        sys.stdout.write("\n".join(lines) + "\n")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job from --list and a data folder")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"creditlens-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
