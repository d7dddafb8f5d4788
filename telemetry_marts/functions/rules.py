"""Business rules shared across tables and reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetry_marts.functions.times import HOUR, time_between
from telemetry_marts.settings import Settings

# Maps each log category to the status that counts as a platform health failure.
FAILURE_STATUS = {"Clusters": "Failed", "Storage": "Failed", "Workspace": "Unavailable"}


def is_recent(timestamp_col: str, settings: Settings) -> Column:
    """Match timestamps at or after the lookback start, including those after the as-of time."""
    return F.col(timestamp_col) >= settings.lookback_start


def is_stale(timestamp_col: str, settings: Settings) -> Column:
    """Match timestamps strictly before the staleness cutoff. Nulls are not considered stale."""
    return F.coalesce(F.col(timestamp_col) < settings.stale_before, F.lit(False))


def is_slow(settings: Settings, duration_ms_col: str = "duration_ms") -> Column:
    """Match durations strictly greater than ``settings.slow_ms``."""
    return F.col(duration_ms_col) > settings.slow_ms


def is_base_table() -> Column:
    """Match base tables. Views and external tables are not considered data products."""
    return F.expr("table_type = 'BASE TABLE'")


def run_failed() -> Column:
    """Match failed runs. Timed-out and cancelled runs count as neither failed nor successful."""
    return F.expr("result_state = 'FAILED'")


def run_succeeded() -> Column:
    """Match successful runs. As with all labels, the state must match exactly."""
    return F.expr("result_state = 'SUCCESS'")


def statement_failed() -> Column:
    """Match statements with a non-null error message, even an empty one."""
    return F.expr("error_message IS NOT NULL")


def in_category(category: str) -> Column:
    """Match log events in the given category."""
    return F.col("category") == category


def log_failure(category: str) -> Column:
    """Match log events in the given category that have its failure status."""
    return in_category(category) & (F.col("status_s") == FAILURE_STATUS[category])


def is_any_log_failure() -> Column:
    """Match log events that satisfy :func:`log_failure` for any category."""
    return reduce(or_, map(log_failure, FAILURE_STATUS))


def is_late_arrival() -> Column:
    """Match log events that reached the collector more than an hour after their event time."""
    return time_between("time_generated", "time_received", HOUR) > 1


def node_count() -> Column:
    """Count a cluster's workers plus its driver. Null or negative worker counts are taken as 0."""
    return F.expr("double(greatest(num_workers, 0)) + 1")
