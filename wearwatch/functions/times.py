"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Producers send yyyy-MM-dd HH:mm:ss without a time zone. Year 0000 is invalid.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for streaming triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def timestamp_literal(epoch_micros: int) -> Column:
    """Build a timestamp literal that supports Parquet predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_micros))


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a UTC timestamp, ignoring surrounding spaces. Returns null if invalid."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_TIMESTAMP_PATTERN),
        F.concat(trimmed, F.lit("Z")).try_cast("timestamp"),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return _floor_divide(micros_between(start, end), to_micros(MILLISECOND))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_between(start, end) / to_micros(HOUR)


def period_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return _floor_divide(F.unix_micros(timestamp), to_micros(interval))


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Round the timestamp down to a multiple of `interval` since the epoch."""
    return F.timestamp_micros(period_number(timestamp, interval) * to_micros(interval))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the UTC time of day as `HH:mm:ss`. Returns null for a null timestamp."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(86_400))
    parts = (
        _floor_divide(second_of_day, 3_600),
        _floor_divide(second_of_day, 60) % 60,
        second_of_day % 60,
    )
    return F.when(second_of_day.isNotNull(), F.format_string("%02d:%02d:%02d", *parts))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
