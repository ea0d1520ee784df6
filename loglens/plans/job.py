"""The daily report job: corrupt lines, top-N visitors and top-N URLs per day.

The job scans and tokenises its input exactly once. That single pass counts
lines per class, hits per (visitor, date) and per (url, date, status), and
keeps the corrupt-line texts, all in one partially aggregated shuffle, and
writes the result as a Parquet table to the shared work folder. Every output
then reads only its kind of row from that table, which is about as large as
the number of distinct keys plus the corrupt lines. The table cuts the
lineage, so a lost executor costs a re-read of it, never a re-parse of the
logs.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.functions import corrupt_text, date_of, status_of, url_of, visitor_of
from loglens.operators.parsing import classify_lines
from loglens.operators.reports import (
    check_top_n, exclude_statuses, normalize_codes, top_n_per_day,
)
from loglens.schema import (
    DEFAULT_EXCLUDED_STATUSES, DEFAULT_TOP_N, LINE_CLASSES, PARSED, SHORT,
)
from loglens.sinks.csv import write_corrupt_lines, write_report
from loglens.sources.logs import read_logs
from loglens.workdir import join_path, new_run_id, remove_dir


@dataclass(frozen=True)
class OutputPaths:
    """Folders the job writes, named by the run id; those of the reports also by N."""

    visitors: str
    urls: str
    corrupt: str

    @classmethod
    def under(cls, output_dir: str, n: int, run_id: str) -> "OutputPaths":
        return cls(
            visitors=join_path(output_dir, f"top_{n}_visitors_{run_id}"),
            urls=join_path(output_dir, f"top_{n}_urls_{run_id}"),
            corrupt=join_path(output_dir, f"corrupt_lines_{run_id}"),
        )


# Kinds of row in the one-pass aggregate of the job.
CLASS_ROWS, VISITOR_ROWS, URL_ROWS, CORRUPT_ROWS = "class", "visitor", "url", "corrupt"


def daily_aggregates(lines: DataFrame, column: str = "value") -> DataFrame:
    """Everything the job writes, from one pass over the lines.

    Every line adds to the count of its class; a parsed line adds to its
    (visitor, date) and its (url, date, status); a short line is kept as its
    corrupt-line text, one row per line (`line` tells repeated texts apart).
    Rows are `kind`, `key`, `date`, `responseCode`, `line`, `count`, counted
    with partial aggregation, so the result is about as large as the number of
    distinct keys plus the corrupt lines, not the number of lines.
    """
    classified = classify_lines(lines, column).withColumn(
        "_line", F.monotonically_increasing_id()
    )
    cls = F.col("line_class")
    parsed = cls == PARSED
    date = date_of("tokens")
    text = F.lit(None).cast("string")

    def row(kind: str, key, day=text, status=text, line=F.lit(None).cast("bigint")):
        return F.struct(
            F.lit(kind).alias("kind"), key.alias("key"), day.alias("date"),
            status.alias("responseCode"), line.alias("line"),
        )

    rows = F.array(
        row(CLASS_ROWS, cls),
        F.when(parsed, row(VISITOR_ROWS, visitor_of("tokens"), date)),
        F.when(parsed, row(URL_ROWS, url_of("token_count", "tokens"), date,
                           status_of("token_count", "tokens"))),
        F.when(cls == SHORT, row(
            CORRUPT_ROWS,
            corrupt_text("token_count", F.coalesce(F.col(column), F.lit(""))),
            line=F.col("_line"),
        )),
    )
    # The rows a line does not make are nulls, dropped after the explode: a
    # higher-order filter on the array would leave generated code.
    hits = classified.select(F.explode(rows).alias("r")).filter(F.col("r").isNotNull())
    return hits.groupBy("r.kind", "r.key", "r.date", "r.responseCode", "r.line").agg(
        F.count(F.lit(1)).alias("count")
    )


def visitor_counts(aggregates: DataFrame) -> DataFrame:
    """Hits per (visitor, date) from `daily_aggregates`."""
    return aggregates.filter(F.col("kind") == VISITOR_ROWS).select(
        F.col("key").alias("visitor"), "date", "count"
    )


def url_status_counts(aggregates: DataFrame) -> DataFrame:
    """Hits per (url, date, responseCode) from `daily_aggregates`."""
    return aggregates.filter(F.col("kind") == URL_ROWS).select(
        F.col("key").alias("url"), "date", "responseCode", "count"
    )


def corrupt_texts(aggregates: DataFrame) -> DataFrame:
    """The corrupt-line texts (`value`), one row per short line."""
    return aggregates.filter(F.col("kind") == CORRUPT_ROWS).select(F.col("key").alias("value"))


def class_totals(aggregates: DataFrame) -> list[tuple[str, int]]:
    """Lines per class, all four classes, from `daily_aggregates` (four rows)."""
    found = {
        r.key: r["count"]
        for r in aggregates.filter(F.col("kind") == CLASS_ROWS).select("key", "count").collect()
    }
    return [(cls, int(found.get(cls, 0))) for cls in LINE_CLASSES]


def _as_lines(spark: SparkSession, source: DataFrame | str | Iterable[str]) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return read_logs(spark, source)


def run_daily_reports(
    spark: SparkSession,
    source: DataFrame | str | Iterable[str],
    output_dir: str,
    n: int = DEFAULT_TOP_N,
    exclude: Iterable[object] | None = DEFAULT_EXCLUDED_STATUSES,
    write_corrupt: bool = True,
    run_id: str | None = None,
    work_dir: str | None = None,
    single_file: bool = True,
    column: str = "value",
    corrupt_single_file: bool = True,
    chronological: bool = False,
) -> DataFrame:
    """Run the whole job and return the number of lines per class (four rows).

    `source` is a folder (or list of folders) of plain and gzip log files, or
    a DataFrame of lines with a `value` column. Outputs go to
    `<output_dir>/top_<n>_visitors_<run_id>`, `top_<n>_urls_<run_id>` and,
    when `write_corrupt` is on, `corrupt_lines_<run_id>`; running again with
    the same run id replaces them. Invalid and overlong lines are counted and
    reach no output. Bad arguments raise `ValueError` before any work starts.

    `single_file` writes each report as one file; `corrupt_single_file` does
    the same for corrupt lines, which grow with the input: turn it off on very
    large inputs so that they are written in parallel. With `chronological`
    the reports list days in calendar order instead of date-text order.
    """
    check_top_n(n)
    if not output_dir:
        raise ValueError("an output directory is required")
    codes = normalize_codes(exclude)
    run_id = run_id or new_run_id()
    paths = OutputPaths.under(output_dir, n, run_id)
    run_scratch = join_path(work_dir or output_dir, f"_work_{run_id}_{uuid4().hex}")
    scratch = join_path(run_scratch, "aggregates")

    try:
        daily_aggregates(_as_lines(spark, source), column).write.mode("overwrite").parquet(scratch)
        table = spark.read.parquet(scratch)

        url_counts = exclude_statuses(url_status_counts(table), codes).groupBy("url", "date").agg(
            F.sum("count").alias("count")
        )
        writes = [
            lambda: write_report(
                top_n_per_day(visitor_counts(table), "visitor", n, chronological=chronological),
                paths.visitors, single_file,
            ),
            lambda: write_report(
                top_n_per_day(url_counts, "url", n, chronological=chronological),
                paths.urls, single_file,
            ),
        ]
        if write_corrupt:
            writes.append(
                lambda: write_corrupt_lines(corrupt_texts(table), paths.corrupt, corrupt_single_file)
            )
        # The outputs only read the table, so their jobs can run side by side.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for done in [pool.submit(w) for w in writes]:
                done.result()
        counts = class_totals(table)
    finally:
        remove_dir(spark, run_scratch)
    return spark.createDataFrame(counts, "line_class string, lines bigint")
