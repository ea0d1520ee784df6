"""Whole jobs: the daily report job, per-configuration runs and incremental runs."""

from loglens.plans.incremental import run_incremental_report, table_lines
from loglens.plans.job import OutputPaths, daily_aggregates, run_daily_reports
from loglens.plans.per_config import daily_reports_per_config
from loglens.plans.visits import run_visit_report

__all__ = [
    "OutputPaths",
    "daily_aggregates",
    "daily_reports_per_config",
    "run_daily_reports",
    "run_incremental_report",
    "run_visit_report",
    "table_lines",
]
