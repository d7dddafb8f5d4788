"""Join results for a subset of documents back to the corpus without shuffling all of its text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize_and_count, unique_column_name
from telemetry_marts.operators.bloom import BloomFilter


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's lookup value as the new column ``output_col``, or null if there is no match.

    This left join is optimized for wide rows with a low match rate. A Bloom filter on the lookup
    keys selects the rows that may match, and all other rows bypass the shuffle. The lookup table
    is materialized first so adaptive query execution can split a hot key across multiple tasks.

    Args:
        lookup_df: Lookup table with a unique ``key`` column and a ``note`` value column.
    """
    lookup_df, key_count = materialize_and_count(lookup_df)
    bloom = BloomFilter(lookup_df, F.col("key"), key_count)
    candidate_df = bloom.possible(df, join_key)
    unmatched_df = bloom.impossible(df, join_key)

    lookup_key_col = unique_column_name(df, f"{output_col}_key")
    renamed_df = lookup_df.select(
        F.col("key").alias(lookup_key_col), F.col("note").alias(output_col)
    )
    joined_df = candidate_df.join(
        renamed_df, join_key == F.col(lookup_key_col), "left"
    ).drop(lookup_key_col)
    return joined_df.union(
        unmatched_df.withColumn(
            output_col, F.lit(None).cast(lookup_df.schema["note"].dataType)
        )
    )


def exclude_keys(df: DataFrame, join_key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the ``key`` column of ``excluded_df``."""
    flag_col = unique_column_name(df, "unwanted")
    lookup_df = excluded_df.select("key").distinct().withColumn("note", F.lit(True))
    return (
        left_join_lookup(df, join_key, lookup_df, flag_col)
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )
