"""loglens: daily top-N reports over web-server access logs, on Spark.

Reads plain or gzip Common Log Format files (or tables of their lines),
classifies every line, parses the well-formed ones into access records with
native Spark expressions, sets malformed lines aside, and reports the top N
visitors and URLs of each day with ties kept.
"""

from loglens.operators import (
    approx_top_n_per_day,
    classify_lines,
    corrupt_lines,
    daily_counts,
    daily_dense_rank,
    exclude_statuses,
    line_class_counts,
    parse_records,
    tokenize_lines,
    top_n_per_day,
    top_urls,
    top_visitors,
    validate_job_configs,
)
from loglens.plans import daily_reports_per_config, run_daily_reports, run_incremental_report
from loglens.sources import read_logs

__version__ = "0.1.0"

__all__ = [
    "approx_top_n_per_day",
    "classify_lines",
    "corrupt_lines",
    "daily_counts",
    "daily_dense_rank",
    "daily_reports_per_config",
    "exclude_statuses",
    "line_class_counts",
    "parse_records",
    "read_logs",
    "run_daily_reports",
    "run_incremental_report",
    "tokenize_lines",
    "top_n_per_day",
    "top_urls",
    "top_visitors",
    "validate_job_configs",
]
