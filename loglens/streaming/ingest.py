"""Taking in a log folder as files arrive, with an account of every file.

One stream watches the folder. Each micro-batch is a set of new files, which the
stream's checkpoint remembers, so a stopped micro-batch runs again with the same
files. Everything it writes is named by its number or by the days it touches, and
replaces what an earlier attempt left there:

* `lines`: what became of every line, by batch and line class. Parsed lines are access
  records; short ones are kept as corrupt-line text, others unchanged.
* `files`: one row per file with its lines of each class.
* `counts`: hits per visitor and per URL of each day, by day bucket and batch.
* `merged`: the counts of all batches up to the last `MERGE_EVERY`th, summed up, so that a
  batch doesn't read those of every earlier one. Two copies take turns: one is read while
  the next is written.
* `reports`: both top-N reports, ranked anew for the buckets that the batch touches.

So it may stop between any two writes without losing or repeating a line. The files
are read and parsed once; all later steps read what the first one wrote.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import corrupt_text, date_of, method_of, status_of, url_of, visitor_of
from loglens.operators.parsing import classify_lines
from loglens.operators.reports import check_top_n, daily_counts, exclude_statuses, normalize_codes
from loglens.schema import DEFAULT_EXCLUDED_STATUSES, DEFAULT_TOP_N, LINE_CLASSES, PARSED, SHORT
from loglens.sinks.tables import date_bucket
from loglens.sources.logs import empty_files, read_arriving_files, read_log_files
from loglens.streaming.reports import _URL, _VISITOR, _publish_reports, _start
from loglens.workdir import join_path, path_exists

FILES_PER_TRIGGER = 1000
#: Batches whose counts are summed up into one table.
MERGE_EVERY = 16
RECORD = ("visitor", "date", "method", "url", "responseCode")
_LINES = (
    "source_file string, visitor string, date string, method string, url string, responseCode string, "
    "value string, line_class string, batch bigint"
)
_FILES = (
    "source_file string, lines bigint, short bigint, overlong bigint, invalid bigint, parsed bigint, batch bigint"
)
_MERGED = "kind string, key string, date string, count bigint, bucket int"
_COUNTS = f"{_MERGED}, batch bigint"


def _replace(df: DataFrame, path: str, *by: str) -> None:
    """Replace those parts of a partitioned table that `df` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _merged_path(output_dir: str, merges: int) -> str:
    return join_path(output_dir, "merged", str(merges % 2))


def _hits_until(spark: SparkSession, output_dir: str, batch_id: int) -> DataFrame | None:
    """Hits per key and day in all batches up to `batch_id`, in one or more rows each; None without any."""
    counts = join_path(output_dir, "counts")
    merges = batch_id // MERGE_EVERY
    merged = _merged_path(output_dir, merges)
    if merges and path_exists(spark, merged):
        batches = ",".join(str(b) for b in range(merges * MERGE_EVERY, batch_id + 1))
        older, path = spark.read.schema(_MERGED).parquet(merged), f"{counts}/bucket=*/batch={{{batches}}}"
    else:
        older, path = None, counts
    try:
        newer = spark.read.schema(_COUNTS).option("basePath", counts).parquet(path).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return older  # none of these batches had a parsed line
    return newer if older is None else older.unionByName(newer)


def _merge_counts(spark: SparkSession, output_dir: str, batch_id: int) -> None:
    """After every `MERGE_EVERY`th batch, sum up the counts so far."""
    merges, batches_since = divmod(batch_id + 1, MERGE_EVERY)
    hits = None if batches_since else _hits_until(spark, output_dir, batch_id)
    if hits is not None:
        sums = hits.groupBy("kind", "key", "date", "bucket").agg(F.sum("count").alias("count"))
        sums.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            _merged_path(output_dir, merges)
        )


def _outcomes(lines: DataFrame) -> DataFrame:
    """Every line with its class, and either its record or its text."""
    parsed = F.col("line_class") == PARSED
    fields = (
        visitor_of("tokens"), date_of("tokens"), method_of("tokens"),
        url_of("token_count", "tokens"), status_of("token_count", "tokens"),
    )
    text = F.when(F.col("line_class") == SHORT, corrupt_text("token_count", "value")).when(~parsed, F.col("value"))
    return classify_lines(lines).select(
        "source_file", "line_class", *[F.when(parsed, f).alias(name) for name, f in zip(RECORD, fields)],
        text.alias("value"),
    )


def take_in_files(
    files: DataFrame, batch_id: int, folder: str, output_dir: str, n: int, codes: list[str]
) -> None:
    """Take in one batch of `files` (path, source_file); doing it again changes nothing."""
    paths = [f.path for f in files.select("path").collect()]  # at most as many as a micro-batch may have
    if paths:
        _take_in(files, paths, batch_id, folder, output_dir, n, codes)
    _merge_counts(files.sparkSession, output_dir, batch_id)


def _take_in(
    files: DataFrame, paths: list[str], batch_id: int, folder: str, output_dir: str, n: int, codes: list[str]
) -> None:
    spark = files.sparkSession
    batch = F.lit(batch_id).alias("batch")
    path = {name: join_path(output_dir, name) for name in ("lines", "files", "counts", "reports")}

    lines = _outcomes(read_log_files(spark, folder, paths))
    _replace(lines.select("*", batch), path["lines"], "batch", "line_class")
    own = join_path(path["lines"], f"batch={batch_id}")  # missing if no file had a line
    written = spark.read.schema(_LINES).option("basePath", path["lines"]).parquet(
        own if path_exists(spark, own) else path["lines"]
    ).filter(F.col("batch") == batch_id)

    totals = written.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("line_class") == c).alias(c) for c in LINE_CLASSES]
    )
    account = files.select("source_file").join(totals, "source_file", "left").na.fill(0)
    _replace(account.select("*", batch), path["files"], "batch")

    records = written.filter(F.col("line_class") == PARSED)
    new = daily_counts(records, "visitor").select(
        F.lit(_VISITOR).alias("kind"), F.col("visitor").alias("key"), "date", "count"
    )
    new = new.union(daily_counts(exclude_statuses(records, codes), "url").select(F.lit(_URL), "url", "date", "count"))
    by_day = new.select("*", date_bucket(F.col("date")).alias("bucket"), batch).hint("rebalance", "bucket")
    _replace(by_day, path["counts"], "bucket", "batch")

    touched = [r.bucket for r in records.select(date_bucket(F.col("date")).alias("bucket")).distinct().collect()]
    if touched:
        hits = _hits_until(spark, output_dir, batch_id).filter(F.col("bucket").isin(touched))
        _publish_reports(hits.groupBy("kind", "key", "date").agg(F.sum("count").alias("count")), n, path["reports"])


def start_folder_ingest(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    checkpoint: str,
    n: int = DEFAULT_TOP_N,
    exclude: Iterable[object] | None = DEFAULT_EXCLUDED_STATUSES,
    files_per_trigger: int = FILES_PER_TRIGGER,
    glob: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep records, corrupt lines, file accounts and both daily reports current under `output_dir`.

    Plain and gzip files may arrive under `folder` in any order; each should appear whole,
    by a move. A file name is taken in once. Read the outputs with `ingested_records`,
    `ingested_corrupt_lines`, `ingested_files` and `ingested_report`.
    """
    check_top_n(n)
    codes = normalize_codes(exclude)
    files = read_arriving_files(spark, folder, files_per_trigger, glob)
    writer = files.writeStream.foreachBatch(
        lambda batch, batch_id: take_in_files(batch, batch_id, folder, output_dir, n, codes)
    )
    return _start(writer, checkpoint, available_now, processing_time).start()


def _lines_of(spark: SparkSession, output_dir: str, line_class: str) -> DataFrame:
    return spark.read.parquet(join_path(output_dir, "lines")).filter(F.col("line_class") == line_class)


def ingested_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Access records of all files taken in: source_file and the record's fields."""
    return _lines_of(spark, output_dir, PARSED).select("source_file", *RECORD)


def ingested_corrupt_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Corrupt-line texts of all files taken in."""
    return _lines_of(spark, output_dir, SHORT).select("source_file", "value")


def ingested_files(spark: SparkSession, output_dir: str, folder: str, glob: str | None = None) -> DataFrame:
    """Every file taken in from `folder`, with its number of lines in all and by class.

    Files without any bytes never reach the stream, so they're looked up in the folder.
    """
    counts = ["lines", "parsed", "short", "overlong", "invalid"]
    read = spark.read.schema(_FILES).parquet(join_path(output_dir, "files")).select("source_file", *counts)
    return read.union(empty_files(spark, folder, glob).select("source_file", *[F.lit(0).alias(c) for c in counts]))


def ingested_report(spark: SparkSession, output_dir: str, key: str) -> DataFrame:
    """The current top-N report of `key`, visitor or url."""
    reports = spark.read.parquet(join_path(output_dir, "reports")).filter(F.col("kind") == key)
    return reports.select(F.col("key").alias(key), "date", "count", "dense_rank")
