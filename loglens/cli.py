"""Command line for the daily report job, for `spark-submit`.

    spark-submit loglens/cli.py INPUT OUTPUT_DIR [--n 10] [--exclude 304 400]
        [--no-corrupt] [--run-id ID] [--parallel-corrupt] [--chronological]

INPUT is a folder (or several) of plain and gzip log files. The job writes its
outputs under OUTPUT_DIR and prints the number of lines per class.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="loglens", description="Daily top-N access-log reports.")
    p.add_argument("input", nargs="+", help="folders of plain or gzip log files")
    p.add_argument("output_dir", help="folder the report folders are written under")
    p.add_argument("--n", type=int, default=10, help="top N per day, ties kept (default 10)")
    p.add_argument("--exclude", nargs="*", default=["304", "400"],
                   help="statuses left out of the URL report (default 304 400)")
    p.add_argument("--no-corrupt", action="store_true", help="do not write corrupt lines")
    p.add_argument("--run-id", default=None, help="names the output folders; a rerun replaces them")
    p.add_argument("--parallel-corrupt", action="store_true",
                   help="write corrupt lines as several part files, in parallel")
    p.add_argument("--chronological", action="store_true",
                   help="list days in calendar order instead of date-text order")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    # Run as a script by spark-submit, the package folder is not on the path yet.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from loglens.plans.job import run_daily_reports

    started_here = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName("loglens-daily-reports").getOrCreate()
    try:
        counts = run_daily_reports(
            spark,
            args.input,
            args.output_dir,
            n=args.n,
            exclude=args.exclude,
            write_corrupt=not args.no_corrupt,
            run_id=args.run_id,
            corrupt_single_file=not args.parallel_corrupt,
            chronological=args.chronological,
        )
        for row in counts.collect():
            print(f"{row.line_class}\t{row.lines}")
    except ValueError as err:
        print(f"loglens: {err}", file=sys.stderr)
        return 2
    finally:
        if started_here:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
