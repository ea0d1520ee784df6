"""Native column expressions for tokenising and parsing access-log lines."""

from loglens.functions.times import calendar_day, requested_at, response_bytes
from loglens.functions.tokens import (
    CONTROL_AND_SPACE,
    corrupt_text,
    date_of,
    line_class,
    method_of,
    split_tokens,
    status_of,
    strip_controls,
    token,
    url_of,
    visitor_of,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "calendar_day",
    "corrupt_text",
    "date_of",
    "line_class",
    "method_of",
    "requested_at",
    "response_bytes",
    "split_tokens",
    "status_of",
    "strip_controls",
    "token",
    "url_of",
    "visitor_of",
]
