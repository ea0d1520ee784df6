"""Parquet tables that later runs read instead of re-parsing raw lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from loglens.operators.parsing import parse_records
from loglens.workdir import path_exists


def write_records_table(lines: DataFrame, path: str, column: str = "value") -> None:
    """Parse every line once and write the access records as Parquet.

    Only parsed lines are written, one row each, with every column the lines
    carry (such as `source_file` and `line_no`). A rerun replaces the table.
    Report runs then read two or three small, dictionary-encoded columns
    instead of tokenising every line again.
    """
    parse_records(lines, column).write.mode("overwrite").parquet(path)


def read_records_table(spark: SparkSession, path: str) -> DataFrame:
    """The access records written by `write_records_table`."""
    return spark.read.parquet(path)


# Day buckets of running-count and report tables: every row of a day lies in
# one bucket, so an update touching a few days rewrites only their buckets.
DATE_BUCKETS = 64


def date_bucket(date: Column, buckets: int = DATE_BUCKETS) -> Column:
    """The bucket a day's rows are kept in."""
    return F.pmod(F.xxhash64(date), F.lit(buckets)).cast("int")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written there.

    A folder without files counts as nothing; any other error is raised.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def replace_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets present in `df` in the bucketed table at `path`.

    The rows are rebalanced by bucket first, so each bucket is written by few
    tasks as few files; AQE splits a bucket that is much larger than the rest.
    """
    df.hint("rebalance", "bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("bucket").parquet(path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """A bucketed table without its bucket column."""
    return spark.read.parquet(path).drop("bucket")
