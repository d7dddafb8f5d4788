"""Joins for nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import can_broadcast, unique_column_name

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 65_536

# Caps the broadcast table of salted keys, which stores a hash and a bucket count per key. Any key
# beyond the cap holds under 0.01% of the rows and is joined without salting.
MAX_SLICED_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left-sided join types."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    return joined.drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    If ``lookup_df`` is under the session's broadcast threshold, Spark broadcasts it and ``df`` is
    not shuffled. Otherwise the join shuffles and the most skewed keys are salted: their rows are
    distributed across salt buckets, and only their lookup rows are replicated per bucket.

    Args:
        spread_by: A column of ``df`` that varies within a key, used to derive the salt.
        how: 'inner' or 'left'.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is 'inner' or 'left', not {how!r}")
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)

    # Hash both sides using the same types, or equal keys could get different salt bucket counts.
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    hash_col, num_salts_col, salt_col = (
        unique_column_name(df, n) for n in ("_key_hash", "_slices", "_slice")
    )
    skewed_keys = F.broadcast(
        _find_skewed_keys(df, key_hash).toDF(hash_col, num_salts_col)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side_df.join(
            skewed_keys, key_hash == F.col(hash_col), "left"
        )
        return with_salt_counts.withColumn(salt_col, F.expr(salt_expr)).drop(
            hash_col, num_salts_col
        )

    # Including the partition ID distributes exact duplicates too, and is stable across retries.
    hashed_salt = f"coalesce(pmod(xxhash64(`{spread_by}`, spark_partition_id()), {num_salts_col}), 0)"
    exploded_salts = f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))"
    joined = add_salt(df, hashed_salt).join(
        add_salt(lookup_df, exploded_salts), [*keys, salt_col], how
    )
    return joined.drop(salt_col)


def _find_skewed_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    key_counts = (
        df.groupBy(key_hash.alias("_key_hash"))
        .count()
        .filter(f"count > {ROWS_PER_SLICE}")
    )
    skewed_keys = key_counts.orderBy(F.desc("count"), "_key_hash").limit(
        MAX_SLICED_KEYS
    )
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SLICE), F.lit(MAX_SALT_BUCKETS)
    )
    return skewed_keys.select("_key_hash", num_salts.alias("_slices"))
