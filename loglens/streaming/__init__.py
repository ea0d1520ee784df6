"""Structured Streaming versions of the daily reports."""

from loglens.streaming.ingest import (
    ingested_corrupt_lines,
    ingested_files,
    ingested_records,
    ingested_report,
    start_folder_ingest,
)
from loglens.streaming.reports import (
    class_totals,
    job_stream_paths,
    read_line_stream,
    start_corrupt_lines,
    start_daily_report_job,
    start_line_class_counts,
    start_top_n,
    totals_as_rows,
)

__all__ = [
    "class_totals",
    "ingested_corrupt_lines",
    "ingested_files",
    "ingested_records",
    "ingested_report",
    "job_stream_paths",
    "read_line_stream",
    "start_corrupt_lines",
    "start_daily_report_job",
    "start_folder_ingest",
    "start_line_class_counts",
    "start_top_n",
    "totals_as_rows",
]
