"""Merge a batch into a saved table, reading only the affected date partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import cached
from telemetry_marts.functions.times import HOUR, time_bucket_index
from telemetry_marts.operators.bloom import maybe_bloom_prefilter
from telemetry_marts.operators.joins import join_null_safe
from telemetry_marts.sinks.saved_table import Batch, SavedTable

# Maximum number of time ranges pushed down to a scan in one predicate. Every row that the scan
# cannot skip is evaluated against them. This limit affects performance only.
MAX_TIME_RANGES = 8


def merge(
    table: SavedTable,
    updates_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Combine ``updates_df`` with the existing rows and overwrite the affected date partitions.

    Suitable for daily loads and small tables. For frequent batches, use ``PartialAggregateTable``.

    Args:
        combine: Reduces a DataFrame with the columns of ``updates_df`` to one row per key. It may
            add derived columns.
    """
    if table.has_applied(batch):
        return
    if not table.dates():
        table.replace(combine(updates_df), batch=batch)
        return
    with cached(updates_df):
        if dates := _get_affected_dates(table, updates_df):
            existing_df = table.read(dates).select(updates_df.columns)
            table.replace(combine(updates_df.unionByName(existing_df)), dates, batch)


def append_new_rows(
    table: SavedTable,
    df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
    time_column: str | None = None,
) -> int:
    """Append deduplicated rows whose key is not in the table, and return the number appended.

    Rows with the same key must be exact duplicates, so only the key columns of the matching date
    partition are scanned, and new dates need no lookup. For small batches, a Bloom filter drops
    non-matching existing keys during the scan.

    Args:
        time_column: A non-null timestamp column, used to skip data outside the batch's hours.
    """
    if table.has_applied(batch):
        return 0
    if not table.dates():
        return table.append(df, batch, distinct=True)
    partition_exists = _in_existing_partition(table)
    with cached(df.filter(partition_exists)) as possible_duplicates:
        existing_df = table.read(_get_affected_dates(table, possible_duplicates))
        if time_column:
            existing_df = existing_df.filter(
                _in_affected_hours(possible_duplicates, time_column)
            )
        existing_keys = maybe_bloom_prefilter(
            existing_df.select(*keys), possible_duplicates, keys
        )
        new_df = join_null_safe(possible_duplicates, existing_keys, keys, "left_anti")
        return table.append(
            df.filter(~partition_exists).unionByName(new_df), batch, distinct=True
        )


def _in_existing_partition(table: SavedTable) -> Column:
    """Build a predicate, never null, that matches rows belonging to an existing partition."""
    if table.date_column is None:
        return F.lit(True)
    dates = table.dates()
    date_literals = (
        ", ".join(f"DATE '{day}'" for day in sorted(dates - {None})) or "NULL"
    )
    column = f"`{table.date_column}`"
    return F.expr(
        f"if({column} IS NULL, {None in dates}, ({column} IN ({date_literals})) IS TRUE)"
    )


def _get_affected_dates(table: SavedTable, updates_df: DataFrame) -> set[date | None]:
    """Return the partitions a batch affects. Only distinct dates are collected to the driver."""
    if table.date_column is None:
        return {None}
    return {day for (day,) in updates_df.select(table.date_column).distinct().collect()}


def _in_affected_hours(df: DataFrame, time_column: str) -> Column:
    """Build a predicate that covers the batch's time span, excluding the largest gaps."""
    min_max_exprs = (
        F.min(F.unix_micros(time_column)),
        F.max(F.unix_micros(time_column)),
    )
    hourly_bounds = sorted(
        df.groupBy(time_bucket_index(time_column, HOUR)).agg(*min_max_exprs).collect()
    )
    if not hourly_bounds:
        return F.lit(False)
    gaps = [(start, end) for (_, _, start), (_, end, _) in pairwise(hourly_bounds)]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_TIME_RANGES - 1]
    endpoints = sorted(
        [hourly_bounds[0][1], hourly_bounds[-1][2], *chain(*largest_gaps)]
    )
    range_template = (
        f"`{time_column}` BETWEEN timestamp_micros({{}}) AND timestamp_micros({{}})"
    )
    return F.expr(
        " OR ".join(range_template.format(*bounds) for bounds in batched(endpoints, 2))
    )
