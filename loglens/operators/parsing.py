"""From a table of raw log lines to classified lines, access records and set-aside lines.

All functions are lazy `DataFrame -> DataFrame` transformations built from
native expressions. Columns of the input other than the line itself (such as
`source_file` and `line_no`) are carried through to every output, so callers
keep whatever identifies a line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from loglens.functions import (
    calendar_day, corrupt_text, date_of, line_class, method_of, requested_at, response_bytes,
    split_tokens, status_of, url_of, visitor_of,
)
from loglens.schema import (
    INVALID, LINE_CLASSES, OVERLONG, PARSED, SHORT, WITH_PROTOCOL,
    WITHOUT_PROTOCOL,
)

_DERIVED = ("tokens", "token_count", "line_class")


def _carried(df: DataFrame, column: str) -> list[str]:
    return [c for c in df.columns if c != column and c not in _DERIVED]


def tokenize_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add `tokens` (array<string>) and `token_count` (int) to every line.

    The split is produced by a one-element `explode`, which Catalyst treats as
    a barrier: filters on the class or the fields stay above it, so each line
    is split exactly once instead of once per use of its tokens. A null line
    is treated as an empty one.
    """
    line = F.coalesce(F.col(column), F.lit(""))
    return lines.select(
        "*", F.explode(F.array(split_tokens(line))).alias("tokens")
    ).withColumn("token_count", F.size("tokens").cast("int"))


def classify_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add `line_class`: short, overlong, invalid or parsed. No line is dropped."""
    tokenized = lines if "tokens" in lines.columns else tokenize_lines(lines, column)
    return tokenized.withColumn("line_class", line_class("token_count", "tokens"))


def _classified(lines: DataFrame, column: str) -> DataFrame:
    return lines if "line_class" in lines.columns else classify_lines(lines, column)


def parse_records(
    lines: DataFrame,
    column: str = "value",
    token_counts: Iterable[int] = (WITHOUT_PROTOCOL, WITH_PROTOCOL),
    timed: bool = False,
) -> DataFrame:
    """One access record per parsed line: visitor, date, method, url, responseCode.

    With `timed`, records also have requested_at (UTC), bytes and day (the date as a
    calendar day), each null where it can't be read.

    `token_counts` picks the layouts: 10 tokens carry the protocol, 9 do not.
    With both (the default) this is the union of the two layouts, produced in
    one pass.
    """
    df = _classified(lines, column)
    keep = sorted(set(token_counts))
    cond = F.col("line_class") == PARSED
    if keep != [WITHOUT_PROTOCOL, WITH_PROTOCOL]:
        cond = cond & F.col("token_count").isin(keep)
    more = {}
    if timed:
        more = {
            "requested_at": requested_at("tokens"), "bytes": response_bytes("tokens"),
            "day": calendar_day(date_of("tokens")),
        }
    return df.filter(cond).select(
        *_carried(df, column),
        visitor_of("tokens").alias("visitor"),
        date_of("tokens").alias("date"),
        method_of("tokens").alias("method"),
        url_of("token_count", "tokens").alias("url"),
        status_of("token_count", "tokens").alias("responseCode"),
        *[column.alias(name) for name, column in more.items()],
    )


def parse_with_protocol(lines: DataFrame, column: str = "value") -> DataFrame:
    """Records from parsed 10-token lines only."""
    return parse_records(lines, column, token_counts=(WITH_PROTOCOL,))


def parse_without_protocol(lines: DataFrame, column: str = "value") -> DataFrame:
    """Records from parsed 9-token lines only."""
    return parse_records(lines, column, token_counts=(WITHOUT_PROTOCOL,))


def corrupt_lines(
    lines: DataFrame, column: str = "value", classes: Iterable[str] = (SHORT,)
) -> DataFrame:
    """Lines of the given classes as `<token count> - <tokens joined by spaces>`."""
    df = _classified(lines, column)
    return df.filter(F.col("line_class").isin(list(classes))).select(
        *_carried(df, column),
        corrupt_text("token_count", F.coalesce(F.col(column), F.lit(""))).alias("value"),
    )


def _lines_of_class(lines: DataFrame, column: str, cls: str) -> DataFrame:
    df = _classified(lines, column)
    return df.filter(F.col("line_class") == cls).select(
        *_carried(df, column), "token_count", F.col(column).alias("value")
    )


def overlong_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines with more than 10 tokens, unchanged, with their token count."""
    return _lines_of_class(lines, column, OVERLONG)


def invalid_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """9- or 10-token lines whose fields cannot be cut out, kept apart unchanged."""
    return _lines_of_class(lines, column, INVALID)


def line_class_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Exactly four rows, `line_class` and `lines`, adding up to the input rows.

    A single global aggregate of four conditional counts: each task sends one
    partial row, so nothing is shuffled by class and a class holding most of
    the input costs no more than any other.
    """
    df = _classified(lines, column)
    counts = df.agg(*[
        F.count_if(F.col("line_class") == cls).alias(cls) for cls in LINE_CLASSES
    ])
    pairs = ", ".join(f"'{cls}', `{cls}`" for cls in LINE_CLASSES)
    return counts.select(
        F.expr(f"stack({len(LINE_CLASSES)}, {pairs}) AS (line_class, lines)")
    ).select("line_class", F.col("lines").cast("bigint"))
