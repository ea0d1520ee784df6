"""Outputs: CSV reports, corrupt-line files and Parquet record tables."""

from loglens.sinks.csv import (
    read_corrupt_lines, read_report, write_corrupt_lines, write_report,
)
from loglens.sinks.tables import read_bucketed, read_records_table, write_records_table

__all__ = [
    "read_bucketed",
    "read_corrupt_lines",
    "read_records_table",
    "read_report",
    "write_corrupt_lines",
    "write_records_table",
    "write_report",
]
