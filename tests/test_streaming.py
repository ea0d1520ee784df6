"""Streaming reports: results after the whole table has arrived, across restarts."""

from __future__ import annotations

import gzip
import os

import oracle
from tables import data_dir
from loglens.operators import corrupt_lines, line_class_counts, parse_records, top_urls, top_visitors
from loglens.sinks import read_bucketed
from loglens.sources import read_log_stream, read_logs
from loglens.streaming import (
    job_stream_paths, read_line_stream, start_corrupt_lines, start_daily_report_job,
    start_line_class_counts, start_top_n,
)


def _stage(spark, tmp_dir, parts=6):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/log_lines.parquet")
    staged = os.path.join(tmp_dir, "staged")
    lines.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return lines, staged, files


def _arrive(staged, files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        os.link(os.path.join(staged, f), os.path.join(inbox, f))


def _run_twice(spark, tmp_dir, start):
    """Half the files, stop, the other half, restart from the same checkpoint."""
    lines, staged, files = _stage(spark, tmp_dir)
    inbox = os.path.join(tmp_dir, "inbox")
    _arrive(staged, files[:3], inbox)
    for q in start(read_line_stream(spark, inbox, 1)):
        q.awaitTermination()
    _arrive(staged, files[3:], inbox)
    for q in start(read_line_stream(spark, inbox, 2)):
        q.awaitTermination()
    return lines


def test_streaming_corrupt_lines_once_each(spark, tmp_dir):
    out, chk = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "chk")
    lines = _run_twice(spark, tmp_dir, lambda s: [start_corrupt_lines(s, out, chk, available_now=True)])
    got = oracle.rows(spark.read.parquet(out))
    assert oracle.diff(got, oracle.rows(corrupt_lines(lines))) == ""


def test_streaming_line_class_counts(spark, tmp_dir):
    out, chk = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "chk")
    lines = _run_twice(spark, tmp_dir, lambda s: [start_line_class_counts(s, out, chk, available_now=True)])
    assert oracle.diff(oracle.rows(spark.read.parquet(out)), oracle.rows(line_class_counts(lines))) == ""


def test_streaming_top_visitors_and_urls(spark, tmp_dir):
    v_out, u_out = os.path.join(tmp_dir, "v"), os.path.join(tmp_dir, "u")
    lines = _run_twice(spark, tmp_dir, lambda s: [
        start_top_n(s, "visitor", v_out, os.path.join(tmp_dir, "cv"), available_now=True),
        start_top_n(s, "url", u_out, os.path.join(tmp_dir, "cu"), exclude=["304", "400"],
                    available_now=True),
    ])
    records = parse_records(lines)
    assert oracle.diff(oracle.rows(read_bucketed(spark, v_out)), oracle.rows(top_visitors(records, 10))) == ""
    assert oracle.diff(oracle.rows(read_bucketed(spark, u_out)), oracle.rows(top_urls(records, 10))) == ""


def test_streaming_daily_report_job(spark, tmp_dir):
    out, chk = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "chk")
    lines = _run_twice(spark, tmp_dir, lambda s: start_daily_report_job(s, out, chk, available_now=True))
    paths = job_stream_paths(out)
    records = parse_records(lines)
    checks = {
        "corrupt_lines": corrupt_lines(lines),
        "top_visitors": top_visitors(records, 10),
        "top_urls": top_urls(records, 10),
        "line_class_counts": line_class_counts(lines),
    }
    for name, expected in checks.items():
        assert oracle.diff(oracle.rows(read_bucketed(spark, paths[name])), oracle.rows(expected)) == "", name


def test_folding_totals_is_idempotent_and_replaces(spark, tmp_dir):
    from loglens.streaming.reports import fold_running_totals

    # Made-up running totals of two micro-batches.
    schema = "visitor string, date string, count bigint"
    first = spark.createDataFrame([("a", "d1", 2), ("b", "d1", 1), ("a", "d2", 5), (None, "d3", 1)], schema)
    second = spark.createDataFrame([("b", "d1", 4), (None, "d3", 2)], schema)
    state = os.path.join(tmp_dir, "state")
    fold_running_totals(first, "visitor", state, 0)
    fold_running_totals(first, "visitor", state, 0)  # a replayed micro-batch
    fold_running_totals(second, "visitor", state, 1)
    fold_running_totals(second, "visitor", state, 1)
    got = sorted(map(tuple, read_bucketed(spark, os.path.join(state, "counts")).collect()), key=repr)
    assert got == sorted([("a", "d1", 2), ("b", "d1", 4), ("a", "d2", 5), (None, "d3", 2)], key=repr)


def test_replay_after_a_lost_bucket_applies_what_was_staged(spark, tmp_dir):
    from loglens.sinks.tables import replace_buckets
    from loglens.streaming import reports as streaming

    schema = "visitor string, date string, count bigint"
    state = f"{tmp_dir}/state"
    first = spark.createDataFrame([("a", "d1", 5), ("b", "d1", 2)], schema)
    streaming.fold_running_totals(first, "visitor", state, 0)
    second = spark.createDataFrame([("a", "d1", 7)], schema)
    streaming.fold_running_totals(second, "visitor", state, 1)
    # A stop between deleting a bucket and writing it anew leaves the table without it.
    other = spark.createDataFrame([("x", "d1", 1)], schema).withColumn(
        "bucket", streaming.date_bucket(streaming.F.col("date")))
    replace_buckets(other, f"{state}/counts")
    streaming.fold_running_totals(second, "visitor", state, 1)
    rows = spark.read.parquet(f"{state}/counts").select("visitor", "count").collect()
    assert sorted(map(tuple, rows)) == [("a", 7), ("b", 2)]


def test_class_counts_survive_a_failed_write(spark, tmp_dir, monkeypatch):
    import pytest
    from loglens.streaming import reports as streaming

    lines = f"{tmp_dir}/lines"
    schema = "value string"
    spark.createDataFrame([("too short",)] * 5, schema).write.mode("append").parquet(lines)

    def run():
        stream = spark.readStream.schema(schema).parquet(lines)
        for query in streaming.start_daily_report_job(stream, f"{tmp_dir}/out", f"{tmp_dir}/cp", available_now=True):
            query.awaitTermination()

    def counts():
        table = spark.read.parquet(f"{tmp_dir}/out/line_class_counts")
        return {r.line_class: r.lines for r in table.collect()}

    run()
    spark.createDataFrame([("1 2 3 4 5 6 7 8 9 10 11",)] * 2, schema).write.mode("append").parquet(lines)
    good = streaming._overwrite

    def failing(df, path):
        good(df.limit(0), path)
        raise OSError("made-up failure in the middle of a write")

    with monkeypatch.context() as patch:
        patch.setattr(streaming, "_overwrite", failing)
        with pytest.raises(Exception):
            run()
    run()
    assert counts() == {"short": 5, "overlong": 2, "invalid": 0, "parsed": 0}


def test_log_files_stream_like_their_batch_scan(spark, tmp_dir):
    lines = [r.value for r in spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
             .filter("value is not null and not value rlike '[\\r\\n]'").select("value").limit(400).collect()]
    inbox, out = os.path.join(tmp_dir, "inbox"), os.path.join(tmp_dir, "out")
    os.makedirs(os.path.join(inbox, "july"))
    with open(os.path.join(inbox, "july", "a b.log"), "w", encoding="utf-8") as plain:
        plain.write("\n".join(lines[:200]))
    with gzip.open(os.path.join(inbox, "august.log.gz"), "wt", encoding="utf-8") as packed:
        packed.write("\n".join(lines[200:]))
    start_top_n(read_log_stream(spark, inbox, 1), "visitor", out, os.path.join(tmp_dir, "chk"),
                available_now=True).awaitTermination()
    got = read_bucketed(spark, out)
    expected = top_visitors(parse_records(read_logs(spark, inbox)))
    assert expected.count() > 0
    assert oracle.diff(oracle.rows(got.select(*expected.columns)), oracle.rows(expected)) == ""
