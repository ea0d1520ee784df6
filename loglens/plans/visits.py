"""The visit report job: sessions of all visitors as a table, and each day's visits as CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.parsing import parse_records
from loglens.operators.visits import IDLE_SECONDS, daily_visits, visitor_sessions
from loglens.sinks.csv import write_report
from loglens.sources.logs import read_logs
from loglens.workdir import join_path

DAILY_SCHEMA = (
    "day date, visits bigint, visitors bigint, hits bigint, single_hit_visits bigint, avg_seconds double"
)


def run_visit_report(
    spark: SparkSession,
    source: DataFrame | str | Iterable[str],
    output_dir: str,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Write `<output_dir>/sessions` (Parquet) and `<output_dir>/daily_visits` (one CSV file), and return the latter.

    `source` is a folder (or list of folders) of plain and gzip log files, or a
    DataFrame of lines. A rerun replaces both. Lines that can't be parsed or have no
    readable time are left out. The daily figures are made from the written sessions.
    """
    lines = source if isinstance(source, DataFrame) else read_logs(spark, source)
    sessions, daily = join_path(output_dir, "sessions"), join_path(output_dir, "daily_visits")
    visitor_sessions(parse_records(lines, timed=True), idle_seconds).write.mode("overwrite").parquet(sessions)
    write_report(daily_visits(spark.read.parquet(sessions)).orderBy("day"), daily)
    return spark.read.csv(daily, header=True, schema=DAILY_SCHEMA)
