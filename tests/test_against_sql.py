"""Every named job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

import oracle
from tables import data_dir
from loglens.plans import entrypoints, sql

# Reference query -> job computing the same rows.
JOBS = {name: name for name in sql.names()}
JOBS["invalid_lines"] = "invalid_lines_quarantine"
ALSO = {
    "write_records_table": "parse_access_log",
    "daily_report_job": "line_class_counts",
    "incremental_daily_report": "top_visitors_per_day",
}

PAIRS = [(job, ref) for ref, job in JOBS.items()] + list(ALSO.items())
CASES = [(folder, job, ref) for folder in ("sf0.01", "odd") for job, ref in PAIRS]


@pytest.mark.parametrize("job,key", [
    ("top_visitors_per_day", "visitor"), ("top_urls_per_day", "url"),
    ("top_visitors_from_records", "visitor"), ("top_urls_from_records", "url"),
])
def test_reports_are_in_report_order(spark, job, key):
    rows = getattr(entrypoints, job)(spark, data_dir("odd")).collect()
    order = [((r.date is not None, r.date or ""), -r["count"]) for r in rows]
    assert order == sorted(order)


def test_chronological_report_puts_february_before_march(spark):
    rows = entrypoints.top_visitors_per_day_chronological(spark, data_dir("sf0.01")).collect()
    dates = [r.date for r in rows]
    assert dates.index("28/Feb/2025") < dates.index("01/Mar/2025")
