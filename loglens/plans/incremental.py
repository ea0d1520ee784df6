"""Keeping the daily top-N visitor report current as log files arrive.

Files are taken in arrival batches: all files whose `received_at` falls in the
same interval (one hour by default) form a batch, batches run in time order,
and files of unknown arrival come last. A backlog of many intervals is taken in
at most `RUN_BATCHES` batches, each of several intervals in a row, so that its
cost follows the lines in it and not the hours it spans. Late lines count on the
date written in them, and a file delivered again under another name is a new
file.

A run first counts the lines of all its files per (batch, visitor, date), in one
pass. Running counts per (visitor, date) and the report are Parquet tables
partitioned by a hash bucket of the date, so every row of a day lies in one
bucket and a batch rewrites only the buckets of the days it touches:

1. the batch's file names are written to `staging/batch=<id>/files`;
2. its counts are added to the running counts of the buckets it touches; the result goes to `staging/batch=<id>/counts`;
3. those buckets of `counts` and `report` are replaced from the staged counts
   (dynamic partition overwrite; the report is ranked per day from them);
4. the batch's file names are appended to `processed`, which commits it,
   and the staged copy is removed.

A run stopped before step 2 finished redoes the batch from scratch. A run
stopped after it finishes the staged batch exactly as recorded: the staged
counts were computed before any bucket was replaced, so replacing again is
harmless. No file name is ever counted twice, and every step reads tables
from storage, so lineage does not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglens.operators.parsing import parse_records
from loglens.operators.reports import check_top_n, top_n_per_day
from loglens.schema import DEFAULT_TOP_N
from loglens.sinks.tables import DATE_BUCKETS, date_bucket, read_or_none, replace_buckets
from loglens.workdir import join_path, new_run_id, path_exists, remove_dir

# Batch number of files whose arrival time is unknown: after every real one.
_NO_ARRIVAL = 2**62
#: Most batches that one run takes its files in.
RUN_BATCHES = 4


def arrival_batches(manifest: DataFrame, interval_seconds: int = 3600) -> DataFrame:
    """`source_file` with `batch_start`: the arrival interval, in epoch seconds.

    Files with no `received_at` get a start after every real one.
    """
    arrived = F.unix_seconds(F.col("received_at").cast("timestamp"))
    start = F.floor(arrived / F.lit(interval_seconds)) * F.lit(interval_seconds)
    return manifest.select(
        "source_file",
        F.coalesce(start.cast("bigint"), F.lit(_NO_ARRIVAL).cast("bigint")).alias("batch_start"),
    )


def _first_intervals(files: dict[int, int], most: int = RUN_BATCHES) -> list[int]:
    """The first arrival interval of every batch, from the number of files in each interval.

    Up to `most` intervals are a batch each. More are joined to batches of about
    equally many files.
    """
    if len(files) <= most:
        return sorted(files)
    total, before, firsts = sum(files.values()), 0, {}
    for start in sorted(files):
        firsts.setdefault(before * most // total, start)
        before += files[start]
    return list(firsts.values())


def run_incremental_report(
    spark: SparkSession,
    manifest: DataFrame,
    lines_for: Callable[[DataFrame], DataFrame],
    state_dir: str,
    n: int = DEFAULT_TOP_N,
    interval_seconds: int = 3600,
    max_batches: int | None = None,
    buckets: int = DATE_BUCKETS,
) -> DataFrame:
    """Process every arrival batch not yet processed; return the current report.

    `manifest` lists files (`source_file`, `received_at`); `lines_for` returns
    the lines (`source_file`, `value`) of the files named in a table (`source_file`). State lives under
    `state_dir`: `processed` (file names by batch), `counts`, `report` (the
    current top-N visitors per day) and `staging`. `max_batches` stops after
    that many new batches, as an interrupted run would.
    """
    check_top_n(n)
    processed_path = join_path(state_dir, "processed")
    counts_path = join_path(state_dir, "counts")
    report_path = join_path(state_dir, "report")

    def staging(batch_id: int, part: str) -> str:
        return join_path(state_dir, "staging", f"batch={batch_id}", part)

    def apply_and_commit(batch_id: int) -> None:
        staged = spark.read.parquet(staging(batch_id, "counts"))
        replace_buckets(staged, counts_path)
        ranked = top_n_per_day(staged, "visitor", n, ordered=False)
        replace_buckets(ranked.withColumn("bucket", date_bucket(F.col("date"), buckets)), report_path)
        # One file, so that one rename commits all names of the batch or none.
        names = spark.read.parquet(staging(batch_id, "files"))
        names.select("source_file", F.lit(batch_id).cast("bigint").alias("batch_id")).coalesce(
            1
        ).write.mode("append").parquet(processed_path)

    def last_committed() -> tuple[DataFrame | None, int]:
        done = read_or_none(spark, processed_path)
        if done is None:
            return None, -1
        top = done.agg(F.max("batch_id")).first()[0]
        return done, -1 if top is None else top

    done, last_id = last_committed()
    pending_id = last_id + 1
    if path_exists(spark, join_path(staging(pending_id, "counts"), "_SUCCESS")):
        # Staged before a stop but not committed: finish it as recorded.
        apply_and_commit(pending_id)
        done, last_id = last_committed()

    # A name listed twice is one file, which came when it was first listed.
    pending = arrival_batches(manifest, interval_seconds).groupBy("source_file").agg(
        F.min("batch_start").alias("batch_start")
    )
    if done is not None:
        pending = pending.join(done.select("source_file"), "source_file", "left_anti")
    # One row per pending arrival interval: a schedule, not data.
    intervals = {r.batch_start: r["count"] for r in pending.groupBy("batch_start").count().collect()}
    firsts = _first_intervals(intervals)
    batch_ids = range(last_id + 1, last_id + 1 + len(firsts))[:max_batches]

    run_dir = join_path(state_dir, "staging", f"run={new_run_id()}")
    if batch_ids:
        batch_of = F.lit(last_id) + sum((F.col("batch_start") >= F.lit(first)).cast("bigint") for first in firsts)
        pending.select("source_file", batch_of.alias("batch")).filter(
            F.col("batch") <= batch_ids[-1]
        ).write.parquet(join_path(run_dir, "files"))
        files = spark.read.schema("source_file string, batch bigint").parquet(join_path(run_dir, "files"))
        records = parse_records(lines_for(files.select("source_file")).select("source_file", "value"))
        records.join(F.broadcast(files), "source_file").groupBy("batch", "visitor", "date").agg(
            F.count(F.lit(1)).alias("count")
        ).withColumn("bucket", date_bucket(F.col("date"), buckets)).hint("rebalance", "batch").write.partitionBy(
            "batch"
        ).parquet(join_path(run_dir, "counts"))
        counted = spark.read.schema(
            "visitor string, date string, count bigint, bucket int, batch bigint"
        ).parquet(join_path(run_dir, "counts"))
        # At most `buckets` values for each batch: which buckets it touches.
        touches = counted.select("batch", "bucket").distinct().collect()

    for batch_id in batch_ids:
        own = F.col("batch") == batch_id
        files.filter(own).select("source_file").write.mode("overwrite").parquet(staging(batch_id, "files"))
        batch = counted.filter(own).drop("batch")
        touched = [r.bucket for r in touches if r.batch == batch_id]
        merged = batch
        existing = read_or_none(spark, counts_path) if touched else None
        if existing is not None:
            merged = existing.filter(F.col("bucket").isin(touched)).unionByName(batch)
        merged.groupBy("bucket", "visitor", "date").agg(F.sum("count").alias("count")).write.mode(
            "overwrite"
        ).parquet(staging(batch_id, "counts"))

        apply_and_commit(batch_id)
        # Committed: the staged copy this run made is no longer needed.
        remove_dir(spark, join_path(state_dir, "staging", f"batch={batch_id}"))
    if batch_ids:
        remove_dir(spark, run_dir)

    report = read_or_none(spark, report_path)
    if report is None:
        return spark.createDataFrame(
            [], "visitor string, date string, count bigint, dense_rank int"
        )
    return report.select("visitor", "date", "count", "dense_rank")


def table_lines(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """`lines_for` over lines with a `source_file` column: a table, or the scan of a log folder."""
    return lambda names: lines.join(F.broadcast(names), "source_file", "left_semi")
