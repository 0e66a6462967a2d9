"""Date parsing and calendar fields, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from starsift.functions.expressions import column

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_SECONDS_PER_DAY = 86_400


def iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset. Return null for any other input."""
    text = column(text)
    with_offset = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
    )
    return with_offset.try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string that round-trips through `iso_timestamp`."""
    utc_ntz = timestamp_add(
        "MICROSECOND",
        unix_micros(column(timestamp)),
        expr("TIMESTAMP_NTZ '1970-01-01'"),
    )
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(column(timestamp)) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(to_utc_date(timestamp), "month")


def format_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(column(date), "yyyy-MM")


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC month as yyyy-MM."""
    return format_month(to_utc_date(timestamp))


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods from `start` to `end`, rather than calendar-day boundaries."""
    elapsed_micros = unix_micros(column(end)) - unix_micros(column(start))
    return call_function("div", elapsed_micros, lit(_SECONDS_PER_DAY * 1_000_000))
