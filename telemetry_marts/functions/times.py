"""Epoch conversions, durations and UTC time buckets, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetry_marts.functions.values import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The limit of 64-bit nanosecond timestamps (years 1677 to 2262), in epoch milliseconds. Larger
# values in listings are data errors, such as timestamps given in microseconds.
MAX_EPOCH_MS = 9_223_372_036_854


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    value = as_column(epoch_ms)
    return F.when(value.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(value))


def elapsed_ms(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """Return end minus start, or null on overflow or if either is 0 ("not yet set" in listings)."""
    unset = F.lit(0)
    return F.try_subtract(F.nullif(end_ms, unset), F.nullif(start_ms, unset))


def ms_to_unit(unit: timedelta, milliseconds: ColumnOrName) -> Column:
    """Convert milliseconds to a fractional number of ``unit``."""
    return as_column(milliseconds) / (unit / timedelta(milliseconds=1))


def time_between(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit / MICROSECOND)


def time_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Which slot holds the time, when time since 1970 is cut into slots of whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / _to_whole_seconds(width))


def time_bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_seconds(
        as_column(bucket_index).cast("bigint") * _to_whole_seconds(width)
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return time_bucket_start(time_bucket_index(timestamp, HOUR), HOUR)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    return F.trunc(utc_day(timestamp), "week")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return time_bucket_start(F.unix_date(day), DAY)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC for a Python date, like :func:`utc_midnight`."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def _to_whole_seconds(width: timedelta) -> int:
    seconds, remainder = divmod(width, SECOND)
    if seconds < 1 or remainder:
        raise ValueError(
            f"A slot must be a positive number of whole seconds, got {width}"
        )
    return seconds
