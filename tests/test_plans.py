"""Physical plans: pruned scans, pushed filters, no Python, one split per line."""

from __future__ import annotations

import os

from tables import data_dir
from loglens.operators import parse_records, top_visitors
from loglens.plans import daily_aggregates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_only_the_line_column_and_runs_no_python(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    plan = _plan(top_visitors(parse_records(lines), 10))
    assert "ReadSchema: struct<value:string>" in plan
    assert "Python" not in plan
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan


def test_job_aggregates_are_read_back_pruned_and_filtered(spark, tmp_dir):
    from loglens.plans.job import visitor_counts

    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    path = os.path.join(tmp_dir, "aggregates")
    daily_aggregates(lines).write.parquet(path)
    plan = _plan(visitor_counts(spark.read.parquet(path)))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,visitor)]" in plan
    assert "ReadSchema: struct<kind:string,key:string,date:string,count:bigint>" in plan


def test_one_pass_aggregates_are_partial_before_the_shuffle(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    plan = _plan(daily_aggregates(lines))
    assert plan.count("FileScan") == 1
    assert "partial_count" in plan


def test_the_tokens_are_computed_once_per_line(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/log_lines.parquet")
    optimized = parse_records(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 1


def test_only_each_days_highest_counts_are_shuffled_for_a_report(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.1')}/log_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        plan = _plan(top_visitors(parse_records(lines), 10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_day = next(i for i, line in enumerate(plan.splitlines()) if "hashpartitioning(date" in line)
    assert "WindowGroupLimit" in "".join(plan.splitlines()[by_day + 1 : by_day + 3])
    assert "Join" not in plan and plan.count("hashpartitioning") == 2
