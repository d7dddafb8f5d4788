"""Skew-resistant running totals and streak detection per key.

A plain window sends all rows of a key to one task. These operators first split each key into
*buckets* of consecutive rows, such as time ranges, and process them independently. Only one or two
rows per bucket are then shuffled by key, to carry results across bucket boundaries.

``bucket`` must be a non-null expression that is non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import estimate_size_bytes
from telemetry_marts.functions.times import DAY, SECOND, time_bucket_index
from telemetry_marts.functions.values import flag

# Use enough buckets to reach this size even if one key holds all rows, or to keep all cores busy.
# The bucket count affects only performance, not results.
BUCKET_BYTES = 16 * 2**20
MAX_BUCKETS = 50_000

# Typical time range covered by a feed.
TYPICAL_TIME_SPAN = 30 * DAY


def time_bucket(df: DataFrame, time_col: str) -> Column:
    """Bucket a time column, with widths from days for small inputs to a minute for the largest."""
    return time_bucket_index(
        time_col, TYPICAL_TIME_SPAN // _bucket_count(df) // SECOND * SECOND
    )


def magnitude_bucket(df: DataFrame, value_col: str) -> Column:
    """Bucket a numeric column of any magnitude on a logarithmic scale, preserving order."""
    magnitude = F.expr(f"signum(`{value_col}`) * log1p(abs(double(`{value_col}`)))")
    return F.floor(magnitude * _bucket_count(df))


def _bucket_count(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(estimate_size_bytes(df) // BUCKET_BYTES, 2 * parallelism), MAX_BUCKETS
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative aggregates over the preceding rows of each key.

    For each column in ``sums``, ``<name>_before`` is its sum over strictly preceding rows (0 if
    none) and ``<name>_in_all`` is its total for the key. For each column in ``maxima``,
    ``<name>_before`` is its maximum over preceding rows (null if none).

    Rows that tie on ``order_by`` are ordered non-deterministically. Pre-aggregate them if that
    matters, or if many rows may share one value.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    bucketed = df.withColumn("_bucket", bucket)

    key_window = Window.partitionBy(*keys)
    preceding_buckets = key_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            *keys,
            "_bucket",
            F.lit(True).alias("_is_carry"),
            *(
                agg_func(name).over(preceding_buckets).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_in_all") for name in sums),
        )
    )

    # Each bucket starts with a carry row holding the aggregates of all preceding buckets.
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.desc_nulls_last("_is_carry"), order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    output_cols = {
        f"{name}_before": F.max(name).over(preceding_rows) for name in maxima
    }
    for name in sums:
        output_cols[f"{name}_before"] = F.coalesce(
            F.sum(name).over(preceding_rows), F.lit(0)
        )
        output_cols[f"{name}_in_all"] = F.max(f"{name}_in_all").over(preceding_rows)
    combined = bucketed.unionByName(carry_rows, allowMissingColumns=True)
    return (
        combined.withColumns(output_cols)
        .filter("_is_carry IS NULL")
        .drop("_bucket", "_is_carry")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row its key's latest ``value_col`` from ``right`` at or before its time.

    ``value_col`` must increase with time. It is null before a key's first right row, and rows with
    a null timestamp are dropped.
    """
    combined = left.unionByName(
        right.select(*keys, time_col, value_col), allowMissingColumns=True
    )
    timeline = combined.filter(F.isnotnull(time_col)).withColumn(
        "_place", F.struct(time_col, F.isnull(value_col))
    )
    cumulative = running_totals(
        timeline, keys, "_place", time_bucket(timeline, time_col), [], [value_col]
    )
    return cumulative.filter(F.isnull(value_col)).select(
        *left.columns, F.col(f"{value_col}_before").alias(value_col)
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    condition: Column,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows that satisfy ``condition``.

    Args:
        order_by: Columns that uniquely order a key's rows. Append others to pass them through.

    Returns:
        The keys, the streak ``length``, and three structs of the ``order_by`` columns: the
        streak's ``first`` and ``last`` rows, and ``ended_by`` for the next row (null if none).
    """
    # A non-matching row that follows another cannot end a streak. Most rows are dropped here.
    previous_length = F.lag("length", default=1).over(
        Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    )
    candidate_rows = (
        df.withColumns({"_lane": bucket, "length": flag(condition)})
        .withColumn("_previous_length", previous_length)
        .filter("length + _previous_length > 0")
    )
    position = F.struct(*order_by)
    single_row_streaks = candidate_rows.select(
        *keys,
        "_lane",
        "length",
        position.alias("_position"),
        F.when(condition, position).alias("first"),
        F.when(condition, position).alias("last"),
        F.when(condition, None).otherwise(position).alias("ended_by"),
    )
    partial_streaks = _merge_partial_streaks(single_row_streaks, keys)

    # Only a bucket's first partial streak and its open-ended last one can cross bucket boundaries.
    # Move them to the key's shared partition (null _lane); the rest are complete and stay
    # distributed.
    bucket_window = Window.partitionBy(*keys, "_lane").orderBy("_position")
    is_complete = (F.row_number().over(bucket_window) > 1) & F.isnotnull("ended_by")
    regrouped = partial_streaks.withColumn("_lane", F.when(is_complete, F.col("_lane")))
    merged = _merge_partial_streaks(
        regrouped.filter("length > 0 OR _lane IS NULL"), keys
    )
    return merged.filter("length > 0").select(
        *keys, "length", "first", "last", "ended_by"
    )


def _merge_partial_streaks(
    partial_streaks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge each terminated partial streak with the open ones just before it in its ``_lane``."""
    backfill_window = (
        Window.partitionBy(*keys, "_lane")
        .orderBy(F.desc("_position"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partial_streaks.withColumn(
            "ended_by", F.last("ended_by", ignorenulls=True).over(backfill_window)
        )
        .groupBy(*keys, "_lane", "ended_by")
        .agg(
            F.min("_position").alias("_position"),
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
