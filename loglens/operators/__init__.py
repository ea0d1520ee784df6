"""DataFrame-to-DataFrame operators: parsing, reports, sketches and config checks."""

from loglens.operators.approx import approx_top_n_per_day, sketch_candidates
from loglens.operators.configs import validate_job_configs
from loglens.operators.deliveries import first_deliveries
from loglens.operators.parsing import (
    classify_lines,
    corrupt_lines,
    invalid_lines,
    line_class_counts,
    overlong_lines,
    parse_records,
    parse_with_protocol,
    parse_without_protocol,
    tokenize_lines,
)
from loglens.operators.reports import (
    count_levels,
    daily_counts,
    daily_dense_rank,
    daily_traffic,
    daily_url_hits,
    daily_visitor_hits,
    exclude_statuses,
    top_n_per_day,
    top_urls,
    top_visitors,
)

__all__ = [
    "approx_top_n_per_day",
    "classify_lines",
    "corrupt_lines",
    "count_levels",
    "daily_counts",
    "daily_dense_rank",
    "daily_traffic",
    "daily_url_hits",
    "daily_visitor_hits",
    "exclude_statuses",
    "first_deliveries",
    "invalid_lines",
    "line_class_counts",
    "overlong_lines",
    "parse_records",
    "parse_with_protocol",
    "parse_without_protocol",
    "sketch_candidates",
    "tokenize_lines",
    "top_n_per_day",
    "top_urls",
    "top_visitors",
    "validate_job_configs",
]
