"""Helpers for ``timestamp_ntz`` columns. No expression here depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, regexp_extract, window

from sensorloom.functions import ColumnOrName, as_column
from sensorloom.functions.text import matching_or_null
from sensorloom.settings import DayRange

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = date(1970, 1, 1)
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal; a date is interpreted as the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: Column | int) -> Column:
    """Build an interval of the given number of minutes."""
    return expr("INTERVAL 1 MINUTE") * minutes


def message_time(text: ColumnOrName) -> Column:
    """Parse a gateway timestamp (``yyyy-MM-dd HH:mm:ss``); return null if invalid."""
    return matching_or_null(text, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a weather station timestamp (``yyyy-MM-ddTHH:mm:ss``); return null if invalid."""
    return matching_or_null(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def from_epoch_millis(epoch_milliseconds: Column) -> Column:
    """Convert Unix epoch milliseconds to a timestamp in UTC."""
    return (
        timestamp_literal(_EPOCH) + expr("INTERVAL '0.001' SECOND") * epoch_milliseconds
    )


def parse_service_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``/Date(milliseconds)/`` string, truncating to seconds and ignoring any offset."""
    seconds = regexp_extract(text, r"\A[^(]*\(([0-9]{10})", 1).try_cast("bigint")
    return from_epoch_millis(seconds * 1000)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` as decimal seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    return floor(seconds_between(timestamp_literal(_EPOCH), timestamp)).cast("bigint")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def tumbling_window_start(
    timestamp: ColumnOrName, period_minutes: int = MINUTES_PER_HOUR
) -> Column:
    """Return the start of the window containing ``timestamp`` (hourly by default).

    Uses Spark's tumbling window, which drops rows with a null timestamp.
    """
    if period_minutes < 1:
        raise ValueError(f"a period lasts at least one minute, not {period_minutes}")
    return window(timestamp, f"{period_minutes} minutes").start


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds; rows with a null timestamp are dropped."""
    return window(timestamp, "1 second").start


def in_day_range(day: ColumnOrName, day_range: DayRange) -> Column:
    """Check whether a date, or a string starting with an ISO date, is in the half-open range."""
    day, in_range = as_column(day), lit(True)
    if day_range.start is not None:
        in_range &= day >= day_range.start.isoformat()
    if day_range.end is not None:
        in_range &= day < day_range.end.isoformat()
    return in_range
