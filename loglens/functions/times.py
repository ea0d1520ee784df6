"""Column expressions for the time of a request, the size of its response, and logged dates.

The time is spread over two tokens, `[dd/MMM/yyyy:HH:mm:ss` and `zone]`. Spark's own
date parser accepts more than logs may hold, such as month names in any case, so the
layout is checked first and the parts are then taken by position.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from loglens.functions.tokens import _col, strip_controls, token

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_DATE = rf"[0-9]{{2}}/({'|'.join(MONTHS)})/[0-9]{{4}}"
_TIME = rf"^\[{_DATE}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_ZONE = r"^[+-](0[0-9]|1[0-4])[0-5][0-9]\]\z"


def _number(text: Column, start: int, length: int) -> Column:
    return F.substr(text, F.lit(start), F.lit(length)).try_cast("int")


def _month(text: Column, start: int) -> Column:
    place = F.instr(F.lit("".join(MONTHS)), F.substr(text, F.lit(start), F.lit(3)))
    return ((place + 2) / 3).cast("int")


def calendar_day(date: Column | str) -> Column:
    """The day of a logged date, or null unless it's a real one written `dd/MMM/yyyy`."""
    date = _col(date)
    midnight = F.try_make_timestamp_ntz(
        _number(date, 8, 4), _month(date, 4), _number(date, 1, 2), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(date.rlike(rf"^{_DATE}\z"), midnight).cast("date")


def requested_at(tokens: Column | str) -> Column:
    """When a request came in, in UTC, or null when its time or zone can't be read."""
    time, zone = token(tokens, 3), token(tokens, 4)
    local = F.try_make_timestamp_ntz(
        _number(time, 9, 4), _month(time, 5), _number(time, 2, 2),
        _number(time, 14, 2), _number(time, 17, 2), _number(time, 20, 2),
    )
    minutes = _number(zone, 2, 2) * 60 + _number(zone, 4, 2)
    to_utc = F.when(zone.startswith("-"), minutes).otherwise(-minutes)
    readable = time.rlike(_TIME) & zone.rlike(_ZONE)
    return F.when(readable, F.timestamp_add("MINUTE", to_utc, local))


def response_bytes(tokens: Column | str) -> Column:
    """Size of the response: the last token, or null unless it's a number."""
    size = strip_controls(F.element_at(_col(tokens), -1))
    return F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("bigint"))
