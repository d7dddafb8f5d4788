"""Test that salted joins match unsalted joins and distribute a hot key across partitions."""

import pytest
from pyspark.sql import functions as F

from telemetry_marts.operators import joins
from telemetry_marts.operators.joins import join_null_safe, lookup_join
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.sessions import session_conf


@pytest.fixture
def rows(spark):
    """Return skewed data with three hot keys: 1 (exact duplicates), 2 (distinct rows) and null."""
    pairs = (
        [(1, 0)] * 60
        + [(2, n) for n in range(40)]
        + [(None, 1)] * 30
        + [(3, 1), (4, None)]
    )
    return spark.createDataFrame(pairs, "key int, id int")


@pytest.fixture
def details(spark):
    """Return a lookup table with a duplicate key (2) and a wider join key type than `rows`."""
    pairs = [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (9, "f")]
    return spark.createDataFrame(pairs, "key bigint, detail string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(rows, details, large_cluster, how):
    assert_same_rows(
        lookup_join(rows, details, ["key"], "id", how), rows.join(details, "key", how)
    )


def test_hot_keys_beyond_salting_limit_are_still_joined(
    rows, details, large_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SLICED_KEYS", 1)
    assert_same_rows(
        lookup_join(rows, details, ["key"], "id"), rows.join(details, "key")
    )


def test_single_hot_key_is_distributed_across_partitions(spark, details, large_cluster):
    skewed_df = spark.range(2_000).withColumn("key", F.expr("int(id div 2000) + 1"))
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(skewed_df, details, ["key"], "id")
        rows_per_partition = dict(
            collect_sorted_rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
    assert sum(rows_per_partition.values()) == 2_000
    assert max(rows_per_partition.values()) < 800


def test_null_safe_join_matches_null_keys(rows, details):
    unmatched_df = join_null_safe(rows, details, ["key"], "left_anti")
    assert collect_sorted_rows(unmatched_df) == [(4, None)]


def test_lookup_join_rejects_full_outer_join(rows, details):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        lookup_join(rows, details, ["key"], "id", "full")
