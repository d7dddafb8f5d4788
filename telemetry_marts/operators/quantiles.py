"""Exact per-key quantiles. Spark's built-ins hold a key's distinct values in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.operators.ordered import magnitude_bucket, running_totals


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return the non-null count ``n`` and the values at the given ascending ranks for each key.

    Args:
        ranks: Maps each output column to a SQL expression for its 1-based rank in terms of ``n``.
    """
    histogram = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    cumulative = running_totals(
        histogram, keys, value_col, magnitude_bucket(histogram, value_col), ["count"]
    )
    agg_exprs = [
        F.expr(f"max(if(count_before < {rank}, `{value_col}`, NULL))").alias(name)
        for name, rank in ranks.items()
    ]
    return (
        cumulative.withColumnRenamed("count_in_all", "n")
        .groupBy(*keys, "n")
        .agg(*agg_exprs)
    )


def percentile_rank(percent: int) -> str:
    """Return SQL for ``ceil(percent / 100 * n)``, using integers to avoid floating-point error."""
    return f"({percent} * n + 99) div 100"


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the count ``n`` and median per key, averaging the two middle values for even ``n``."""
    middle_values = values_at_ranks(
        df, keys, value_col, {"low": "(n + 1) div 2", "high": "n div 2 + 1"}
    )
    return middle_values.select(
        *keys, "n", F.expr("(double(low) + double(high)) / 2").alias(output_col)
    )
