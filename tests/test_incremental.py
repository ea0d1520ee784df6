"""Incremental report over files arriving in batches, with a stop and a restart."""

from __future__ import annotations

import os

import oracle
from tables import data_dir
from loglens.operators import parse_records, top_visitors
from loglens.plans import run_incremental_report, table_lines


def test_stop_restart_and_rerun_equal_the_batch_report(spark, tmp_dir):
    tables = data_dir("sf0.1")
    files = spark.read.parquet(f"{tables}/log_files.parquet")
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    state = os.path.join(tmp_dir, "state")
    expected = oracle.rows(top_visitors(parse_records(lines), 10))
    partial = run_incremental_report(spark, files, table_lines(lines), state, max_batches=2)
    assert oracle.diff(oracle.rows(partial), expected) != ""
    done = run_incremental_report(spark, files, table_lines(lines), state)
    assert oracle.diff(oracle.rows(done), expected) == ""
    again = run_incremental_report(spark, files, table_lines(lines), state)
    assert oracle.diff(oracle.rows(again), expected) == ""
    processed = spark.read.parquet(os.path.join(state, "processed"))
    assert processed.count() == processed.select("source_file").distinct().count() == files.count()


def test_stop_between_staging_and_commit_counts_nothing_twice(spark, tmp_dir, monkeypatch):
    tables = data_dir("sf0.01")
    files = spark.read.parquet(f"{tables}/log_files.parquet")
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    state = os.path.join(tmp_dir, "state")
    expected = oracle.rows(top_visitors(parse_records(lines), 10))

    from pyspark.sql import DataFrameWriter

    real_parquet = DataFrameWriter.parquet
    calls = {"n": 0}

    def stop_before_first_commit(self, path, *args, **kwargs):
        if path.endswith("processed"):
            calls["n"] += 1
            if calls["n"] == 2:
                raise RuntimeError("stopped for the test")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop_before_first_commit)
    try:
        run_incremental_report(spark, files, table_lines(lines), state)
    except RuntimeError:
        pass
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    done = run_incremental_report(spark, files, table_lines(lines), state)
    assert oracle.diff(oracle.rows(done), expected) == ""


def test_stop_in_the_middle_of_a_commit_counts_no_file_twice(spark, tmp_dir, monkeypatch):
    import pytest
    from loglens.plans import incremental

    line = 'h{} - - [03/Mar/2025:01:02:03 -0500] "GET / HTTP/1.0" 200 1'
    lines = spark.createDataFrame([(f"f{i}", line.format(i % 2)) for i in range(6)], "source_file string, value string")
    files = spark.createDataFrame([(f"f{i}", None) for i in range(6)], "source_file string, received_at timestamp")
    state = f"{tmp_dir}/state"
    good, calls = incremental.replace_buckets, []

    def failing(df, path):
        calls.append(path)
        if len(calls) == 2:  # counts are replaced, the report isn't, no name is committed
            raise OSError("made-up stop")
        good(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "replace_buckets", failing)
        with pytest.raises(OSError):
            incremental.run_incremental_report(spark, files, table_lines(lines), state)
    for _ in range(2):
        done = incremental.run_incremental_report(spark, files, table_lines(lines), state)
        assert sorted(tuple(r)[:3] for r in done.collect()) == [
            ("h0", "03/Mar/2025", 3), ("h1", "03/Mar/2025", 3)]
    names = spark.read.parquet(f"{state}/processed")
    assert names.count() == 6 and len(names.inputFiles()) == 1


def test_a_backlog_of_many_hours_is_counted_in_one_pass_and_few_batches(spark, tmp_dir):
    from datetime import datetime, timedelta

    line = 'h{} - - [{:02}/Mar/2025:01:02:03 -0500] "GET / HTTP/1.0" 200 1'
    rows = [(f"f{i}", line.format(i % 3, 1 + i % 2)) for i in range(12)]
    lines = spark.createDataFrame(rows, "source_file string, value string")
    hours = [(f"f{i}", datetime(2025, 3, 1) + timedelta(hours=2 * i)) for i in range(11)] + [("f11", None)]
    files = spark.createDataFrame(hours, "source_file string, received_at timestamp")
    passes = []

    def lines_for(names):
        passes.append(1)
        return table_lines(lines)(names)

    done = run_incremental_report(spark, files, lines_for, f"{tmp_dir}/state")
    assert oracle.diff(oracle.rows(done), oracle.rows(top_visitors(parse_records(lines), 10))) == ""
    processed = spark.read.parquet(f"{tmp_dir}/state/processed").orderBy("batch_id", "source_file").collect()
    batches = {r.source_file: r.batch_id for r in processed}
    assert len(passes) == 1 and len(processed) == 12 and set(batches.values()) == {0, 1, 2, 3}
    assert [batches[f"f{i}"] for i in range(12)] == sorted(batches.values())
