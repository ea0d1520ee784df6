"""Inputs: log files and tables of log lines or records."""

from loglens.sources.logs import read_log_lines, read_log_stream, read_logs, read_table

__all__ = ["read_log_lines", "read_log_stream", "read_logs", "read_table"]
