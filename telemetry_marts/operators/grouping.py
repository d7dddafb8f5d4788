"""Per-group row selection and subtotals, using map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.values import ColumnOrName, sum_columns


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Ties are broken by the remaining columns, so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreak_cols)).alias("_winner")
    )
    return max_rows.select(
        [name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows for each key, with a 1-based row number in ``rank_col``.

    Spark recognises this pattern and keeps only ``n`` rows per key in each task before the
    shuffle, up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def with_subtotals(
    aggregated_df: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll up pre-aggregated rows by each grouping set, named in the ``grouped_by`` column.

    Columns outside all grouping sets are summed. Unlike ``cube``, this does not replicate the raw
    rows per grouping set, and an empty grouping set yields a row of zeros for empty input.
    """
    dimensions = list(
        dict.fromkeys(key for keys in grouping_sets.values() for key in keys)
    )
    measures = [name for name in aggregated_df.columns if name not in dimensions]
    return union_by_name(
        aggregated_df.groupBy(*keys).agg(
            F.lit(set_name).alias("grouped_by"), *sum_columns(*measures)
        )
        for set_name, keys in grouping_sets.items()
    ).select("grouped_by", *dimensions, *measures)
