"""CSV outputs of the daily report job, and reading them back.

Every output is a folder holding comma-separated part files with a header,
written in overwrite mode. With `single_file` (the default, as the reports are
delivered) the folder holds exactly one data file:

* a report is sorted, and `coalesce(1)` after the sort reads the range
  partitions in order, so the file keeps report order;
* corrupt lines have no shuffle before the write, so `repartition(1)` keeps the
  scan parallel and only the final write runs in one task.

A report's size is bounded by N, the number of days and ties. Corrupt lines
grow with the input, so on very large inputs pass `single_file=False` to write
them in parallel.

Spark's CSV writer trims characters up to U+0020 from both ends of every
field, quotes fields holding a comma, quote or line break (escaping quotes with
a backslash), and writes an empty string as `""`, which reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.schema import report_schema


def write_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a top-N report, in its order, as CSV with a header."""
    out = report.coalesce(1) if single_file else report
    out.write.mode("overwrite").option("header", True).csv(path)


def write_corrupt_lines(corrupt: DataFrame, path: str, single_file: bool = True) -> None:
    """Write the corrupt-line texts as CSV with the header `value`."""
    out = corrupt.select("value")
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_report(spark: SparkSession, path: str, key: str) -> DataFrame:
    """A report folder read back: `key`, `date`, `count` bigint, `dense_rank` int."""
    return spark.read.csv(path, header=True, schema=report_schema(key), multiLine=True)


def read_corrupt_lines(spark: SparkSession, path: str) -> DataFrame:
    """A corrupt-line folder read back: `value`."""
    return spark.read.csv(path, header=True, schema="value string", multiLine=True)
