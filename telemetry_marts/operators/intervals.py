"""Time interval operators: daily splitting, concurrency counts and gap-based merging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_marts.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    utc_midnight,
    time_bucket_index,
    time_bucket_start,
)
from telemetry_marts.functions.values import sum_columns
from telemetry_marts.operators.ordered import running_totals, time_bucket


def hours_between(start: datetime, end: datetime) -> Column:
    """Return an array with the start of every UTC hour that overlaps ``[start, end)``."""
    first_hour, last_hour = (
        time_bucket_index(F.lit(ts), HOUR) for ts in (start, end - MICROSECOND)
    )
    return F.transform(
        F.sequence(first_hour, last_hour), lambda hour: time_bucket_start(hour, HOUR)
    )


def clip_to(intervals: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Clip ``[start_time, end_time)`` to ``[since, until)``, dropping empty intervals."""
    return (
        intervals.filter("start_time < end_time")
        .filter((F.col("start_time") < until) & (F.col("end_time") > since))
        .withColumns(_clipped_bounds(F.lit(since), F.lit(until)))
    )


def split_by_day(
    intervals: DataFrame, since: datetime, until: datetime, date_col: str
) -> DataFrame:
    """Clip ``[start_time, end_time)`` to ``[since, until)`` and split at each UTC midnight.

    Returns one row per non-empty segment, with its date in the new column ``date_col``.
    """
    clipped = clip_to(intervals, since, until)
    inclusive_end = F.timestamp_micros(F.unix_micros("end_time") - 1)
    days = F.explode(
        F.sequence(
            time_bucket_index("start_time", DAY), time_bucket_index(inclusive_end, DAY)
        )
    )
    segments = clipped.withColumn(date_col, days).withColumn(
        date_col, F.date_from_unix_date(date_col)
    )
    return segments.withColumns(
        _clipped_bounds(utc_midnight(date_col), utc_midnight(F.date_add(date_col, 1)))
    )


def _clipped_bounds(start: Column, end: Column) -> dict[str, Column]:
    return {
        "start_time": F.greatest("start_time", start),
        "end_time": F.least("end_time", end),
    }


def concurrency_steps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count concurrent ``[start_time, end_time)`` intervals per key by sweep line (no self-join).

    Returns:
        One row per key and ``instant`` at which a non-empty interval starts or ends, with the
        number of intervals starting at that instant (``started``), active just before it
        (``active_before``) and active from it onwards (``active``).
    """
    endpoints = intervals.filter("start_time < end_time").selectExpr(
        *keys, "stack(2, start_time, 1, 0, end_time, 0, 1) AS (instant, started, ended)"
    )
    deltas = endpoints.groupBy(*keys, "instant").agg(*sum_columns("started", "ended"))
    bucket = time_bucket(deltas, "instant")
    cumulative = running_totals(deltas, keys, "instant", bucket, ["started", "ended"])
    return cumulative.selectExpr(
        *keys,
        "instant",
        "started",
        "started_before - ended_before AS active_before",
        "started_before - ended_before + started - ended AS active",
    )


def spans_by_slot(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate events to one span (``first_time``, ``last_time``) per key and ``gap``-wide slot.

    Events in a slot are never more than ``gap`` apart, so :func:`merge_spans` gives the same result
    on the spans as on the raw events, while even a hot key has only one row per slot.
    """
    return (
        events.groupBy(*keys, time_bucket_index(time_col, gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *agg_exprs,
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing ``sum_cols``."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    previous_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = (
        F.unix_micros("first_time") - F.unix_micros(previous_max_end)
        > gap // MICROSECOND
    )
    return (
        spans.withColumn("_opens_new", is_new_span)
        .withColumn("_span", F.count_if("_opens_new").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *sum_columns(*sum_cols),
        )
        .drop("_span")
    )
