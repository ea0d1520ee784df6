"""Column names, line classes and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The four classes a log line can fall in, decided by its space-separated tokens.
SHORT = "short"          # fewer than 9 tokens: set aside as a corrupt line
OVERLONG = "overlong"    # more than 10 tokens: combined format, spaces in the URL
INVALID = "invalid"      # 9 or 10 tokens whose fields cannot be cut out
PARSED = "parsed"        # 9 or 10 tokens that give an access record
LINE_CLASSES = (SHORT, OVERLONG, INVALID, PARSED)

# Token counts of the two accepted layouts: with and without the protocol token.
WITH_PROTOCOL = 10
WITHOUT_PROTOCOL = 9

# Settings the daily report job ships with.
DEFAULT_TOP_N = 10
DEFAULT_EXCLUDED_STATUSES = ("304", "400")

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def report_schema(key: str) -> T.StructType:
    """Schema of a daily top-N report keyed by `key` (visitor or url)."""
    return T.StructType([
        T.StructField(key, T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("dense_rank", T.IntegerType()),
    ])
