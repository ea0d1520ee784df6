"""The daily reports kept current over a stream of log lines.

Lines may arrive in any order and in any batches. There is no watermark: a
line that arrives after lines of later dates still counts on the date written
in it, so running counts are kept for every (key, date) seen. They live in
Structured Streaming's state store, partitioned by key across the shuffle
partitions and checkpointed with the query, so a stopped query resumes where
it stopped without losing or double-counting a line.

* Corrupt lines go to a Parquet file sink in append mode. The sink's commit
  log makes the output exactly-once across restarts.
* A report query runs its aggregation in update mode, so each micro-batch
  hands over only the (key, date) totals it changed. They replace the old
  totals in a table of running counts partitioned by a hash bucket of the
  date, and only the touched buckets of the report are ranked again. The cost
  of a micro-batch follows the days it touches, not everything seen so far.
  Replacing totals is idempotent, so a replayed micro-batch writes the same
  tables again.
* Line-class counts are a single global aggregate: four numbers, rewritten
  whole after every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import date_of, status_of, url_of, visitor_of
from loglens.operators.parsing import classify_lines, corrupt_lines, parse_records
from loglens.operators.reports import (
    check_top_n, daily_counts, exclude_statuses, normalize_codes, top_levels, top_n_per_day,
)
from loglens.schema import (
    DEFAULT_EXCLUDED_STATUSES, DEFAULT_TOP_N, LINE_CLASSES, LINES_SCHEMA, PARSED,
)
from loglens.sinks.tables import DATE_BUCKETS, date_bucket, read_or_none, replace_buckets
from loglens.workdir import join_path, path_exists, remove_dir


def read_line_stream(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of log lines from Parquet files (`source_file`, `line_no`, `value`)
    arriving in `folder`, oldest file first."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def start_corrupt_lines(
    lines: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every short line, as corrupt-line text, to Parquet at `output_path`."""
    writer = corrupt_lines(lines).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time).start(output_path)


def class_totals(lines: DataFrame) -> DataFrame:
    """One row with the number of lines of each class, as four columns."""
    classified = classify_lines(lines)
    return classified.agg(*[
        F.count_if(F.col("line_class") == cls).alias(cls) for cls in LINE_CLASSES
    ])


def totals_as_rows(totals: DataFrame) -> DataFrame:
    """Four rows, `line_class` and `lines`, from the one-row class totals."""
    pairs = ", ".join(f"'{cls}', `{cls}`" for cls in LINE_CLASSES)
    return totals.select(
        F.expr(f"stack({len(LINE_CLASSES)}, {pairs}) AS (line_class, lines)")
    ).select("line_class", F.col("lines").cast("bigint"))


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def start_line_class_counts(
    lines: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the number of lines per class at `output_path`, rewritten per batch."""
    writer = class_totals(lines).writeStream.outputMode("complete").foreachBatch(
        lambda batch, _id: _overwrite(totals_as_rows(batch), output_path)
    )
    return _start(writer, checkpoint, available_now, processing_time).start()


def fold_running_totals(
    updates: DataFrame, key: str | list[str], state_dir: str, batch_id: int,
    buckets: int = DATE_BUCKETS,
) -> tuple[DataFrame, str]:
    """Fold updated running totals into the bucketed counts table under `state_dir`.

    `updates` holds the new total `count` of every (key..., date) a
    micro-batch changed; `key` is one key column or several. Rows of the touched buckets that were not updated are kept, the
    updated ones are replaced. Returns the full counts of the touched buckets,
    to rank them, and the staging folder they were read from.

    The merged buckets are staged in full before the table is touched. When a
    stopped micro-batch runs again, what it had staged is applied as it is: the
    table itself may have lost a bucket half-way.
    """
    spark = updates.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    updates = updates.select(*keys, "date", "count").withColumn(
        "bucket", date_bucket(F.col("date"), buckets)
    )
    counts_path = join_path(state_dir, "counts")
    staged_path = join_path(state_dir, "staging", f"batch={batch_id}")
    if not path_exists(spark, join_path(staged_path, "_SUCCESS")):
        existing = read_or_none(spark, counts_path)
        merged = updates if existing is None else _merge_totals(existing, updates, [*keys, "date"])
        merged.write.mode("overwrite").parquet(staged_path)
    else:
        updates.count()  # the query's own state only moves on when its micro-batch has run
    staged = spark.read.schema(updates.schema).parquet(staged_path)
    replace_buckets(staged, counts_path)
    return staged, staged_path


def _merge_totals(existing: DataFrame, updates: DataFrame, names: list[str]) -> DataFrame:
    """The touched buckets of `existing`, with updated totals in place of the old ones."""
    # At most `buckets` rows, so the broadcast is bounded; the semi-join on the
    # partition column lets dynamic partition pruning skip untouched buckets.
    touched = F.broadcast(updates.select("bucket").distinct())
    old = existing.join(touched, "bucket", "left_semi")
    changed = updates.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(names)])
    kept = old.join(
        changed,
        on=[old[c].eqNullSafe(changed[f"_k{i}"]) for i, c in enumerate(names)],
        how="left_anti",
    )
    return kept.unionByName(updates)


def _publish_top_n(updates: DataFrame, key: str, n: int, state_dir: str, report_path: str,
                   batch_id: int) -> None:
    """After a micro-batch: fold its totals in and re-rank the touched days."""
    folded, staged_path = fold_running_totals(updates, key, state_dir, batch_id)
    ranked = top_n_per_day(folded.drop("bucket"), key, n, ordered=False)
    replace_buckets(ranked.withColumn("bucket", date_bucket(F.col("date"))), report_path)
    remove_dir(updates.sparkSession, staged_path)


def start_top_n(
    lines: DataFrame,
    key: str,
    output_path: str,
    checkpoint: str,
    n: int = DEFAULT_TOP_N,
    exclude: Iterable[object] | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the top `n` `key`s (visitor or url) per day at `output_path`.

    The report is a Parquet table bucketed by day (read it with
    `loglens.sinks.read_bucketed`); the running counts live beside the
    query's checkpoint, under `<checkpoint>/running_counts`.
    """
    check_top_n(n)
    records = exclude_statuses(parse_records(lines), normalize_codes(exclude))
    counts = daily_counts(records, key)
    state_dir = join_path(checkpoint, "running_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _publish_top_n(batch, key, n, state_dir, output_path, batch_id)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint, available_now, processing_time).start()


# Kinds of running count kept by the streaming job, one state table for all.
_VISITOR, _URL, _CLASS = "visitor", "url", "class"


def _job_counts(lines: DataFrame, codes: list[str]) -> DataFrame:
    """Running counts keyed by (kind, key, date): visitors, URLs and classes."""
    classified = classify_lines(lines)
    cls = F.col("line_class")
    parsed = cls == PARSED
    status = status_of("token_count", "tokens")
    url_counted = parsed if not codes else parsed & ~status.isin(codes)
    date = date_of("tokens")
    kinds = F.array(
        F.struct(F.lit(_CLASS).alias("kind"), cls.alias("key"),
                 F.lit(None).cast("string").alias("date")),
        F.when(parsed, F.struct(F.lit(_VISITOR).alias("kind"),
                                visitor_of("tokens").alias("key"), date.alias("date"))),
        F.when(url_counted, F.struct(F.lit(_URL).alias("kind"),
                                     url_of("token_count", "tokens").alias("key"),
                                     date.alias("date"))),
    )
    # Counts a line does not add to are nulls, dropped after the explode: a
    # higher-order filter on the array would leave generated code.
    hits = classified.select(F.explode(kinds).alias("h")).filter(F.col("h").isNotNull())
    return hits.groupBy("h.kind", "h.key", "h.date").agg(F.count(F.lit(1)).alias("count"))


def _publish_reports(counts: DataFrame, n: int, reports_path: str) -> None:
    """Rank the touched days of both reports and replace them."""
    rows = top_levels(counts, n, ["kind", "date"]).select(
        "kind", F.col("key"), "date", "count", "dense_rank",
        date_bucket(F.col("date")).alias("bucket"),
    )
    rows.hint("rebalance", "kind", "bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("kind", "bucket").parquet(reports_path)


def start_daily_report_job(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    n: int = DEFAULT_TOP_N,
    exclude: Iterable[object] | None = DEFAULT_EXCLUDED_STATUSES,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """The daily report job as two streaming queries over the same lines.

    One appends corrupt lines to `<output_dir>/corrupt_lines`; the other
    keeps one state table of running counts per (kind, key, date) and after
    every micro-batch folds the visitor and URL totals into one table of
    running counts, re-ranks the touched days of both in one plan, updates
    the `reports` table (partitioned by kind and day bucket: `top_visitors`
    and `top_urls` are its `kind=` folders, with rows key, date, count,
    dense_rank, read with `loglens.sinks.read_bucketed`), and rewrites
    `line_class_counts`.
    """
    check_top_n(n)
    codes = normalize_codes(exclude)
    paths = job_stream_paths(output_dir)
    corrupt = start_corrupt_lines(
        lines, paths["corrupt_lines"], join_path(checkpoint_dir, "corrupt_lines"),
        available_now, processing_time,
    )

    state_dir = join_path(checkpoint_dir, "running_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            folded, staged_path = fold_running_totals(batch, ["kind", "key"], state_dir, batch_id)
            counts, kind = folded.drop("bucket"), F.col("kind")
            # At most four rows. Every micro-batch changes a class, so all of them are here.
            totals = {r.key: r["count"] for r in counts.filter(kind == _CLASS).collect()}
            class_rows = batch.sparkSession.createDataFrame(
                [(cls, int(totals.get(cls, 0))) for cls in LINE_CLASSES],
                "line_class string, lines bigint",
            )
            reports = counts.filter(kind.isin(_VISITOR, _URL))
            jobs = [
                lambda: _publish_reports(reports, n, paths["reports"]),
                lambda: _overwrite(class_rows, paths["line_class_counts"]),
            ]
            with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
                for done in [pool.submit(job) for job in jobs]:
                    done.result()
            remove_dir(batch.sparkSession, staged_path)
        finally:
            batch.unpersist()

    writer = _job_counts(lines, codes).writeStream.outputMode("update").foreachBatch(publish)
    reports = _start(
        writer, join_path(checkpoint_dir, "reports"), available_now, processing_time
    ).start()
    return [corrupt, reports]


def job_stream_paths(output_dir: str) -> dict[str, str]:
    """Folders the streaming job keeps current under `output_dir`.

    Both reports live in one table partitioned by kind; `top_visitors` and
    `top_urls` are its `kind=` folders, readable on their own.
    """
    reports = join_path(output_dir, "reports")
    return {
        "corrupt_lines": join_path(output_dir, "corrupt_lines"),
        "reports": reports,
        "top_visitors": join_path(reports, f"kind={_VISITOR}"),
        "top_urls": join_path(reports, f"kind={_URL}"),
        "line_class_counts": join_path(output_dir, "line_class_counts"),
    }
