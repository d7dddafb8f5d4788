"""Test minimax cuts against a dynamic programming reference and validate shard assignments."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetry_marts.llm import sharding
from telemetry_marts.llm.minimax_cuts import find_minimax_cuts
from telemetry_marts.llm.sharding import assign_shards, write_shards
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
    random_text,
)


def best_capacity(sizes, num_partitions):
    prefix_sums = [0, *accumulate(sizes)]
    capacities = prefix_sums
    for _ in range(num_partitions - 1):
        capacities = [
            min(
                max(capacity, end - start)
                for capacity, start in zip(capacities, prefix_sums)
                if start <= end
            )
            for end in prefix_sums
        ]
    return capacities[-1]


def compute_cuts(sizes, num_partitions, reach=0):
    """Partition a sequence of groups and return the partition sizes and number of groups visited."""
    boundaries = [0, *accumulate(sizes)]
    visited = set()

    def fetch_nearby_groups(offsets):
        for group_index in (bisect_right(boundaries, offset) - 1 for offset in offsets):
            visited.update(
                pairwise(
                    boundaries[max(group_index - reach, 0) : group_index + reach + 2]
                )
            )
        return visited

    capacity, cut_offsets = find_minimax_cuts(
        boundaries[-1], num_partitions, fetch_nearby_groups
    )
    assert set(cut_offsets) <= set(boundaries)
    partition_sizes = [
        end - start for start, end in pairwise([0, *cut_offsets, boundaries[-1]])
    ]
    assert (
        len(partition_sizes) == num_partitions
        and min(partition_sizes) >= 0
        and max(partition_sizes) == capacity
    )
    return partition_sizes, len(visited)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), max_size=25), st.integers(1, 9)
)
def test_cuts_minimize_largest_partition(sizes, num_partitions):
    assert max(compute_cuts(sizes, num_partitions)[0]) == best_capacity(
        sizes, num_partitions
    )


@pytest.mark.parametrize("hot_size", [1, 10**8])
def test_search_visits_few_groups_and_leaves_no_empty_partitions(hot_size):
    rng = random.Random(0)
    sizes = [int(100 * rng.paretovariate(1.5)) for _ in range(500_000)]
    partition_sizes, num_visited = compute_cuts(
        [*sizes[:200_000], hot_size, *sizes[200_000:]], 40, reach=100
    )
    assert num_visited < 50_000 and min(partition_sizes) > 0


def assert_valid_sharding(rows):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize("copies", [2, 200])
def test_shards_match_optimal_contiguous_partitioning(
    spark, large_cluster, monkeypatch, copies
):
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 2)
    texts = [random_text(seed, 1 + seed % 50) for seed in range(400)] + [
        random_text("hot", 25)
    ] * copies
    assigned_df = assign_shards(make_corpus(spark, make_documents(texts)), 7)
    rows = assigned_df.orderBy(F.xxhash64("text")).collect()
    assert_valid_sharding(rows)

    group_sizes, shard_sizes = Counter(), Counter()
    for row in rows:
        group_sizes[row.text] += row.size
        shard_sizes[row.shard] += row.size
    assert len(rows) == len(texts) and list(shard_sizes) == list(range(7))
    assert max(shard_sizes.values()) == best_capacity(group_sizes.values(), 7)


@pytest.mark.parametrize("shards", [1, 100])
def test_assigns_slot_to_every_edge_case_row(odd_corpus, shards):
    rows = assign_shards(odd_corpus, shards).collect()
    assert_valid_sharding(rows)
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.shard < shards and row.cell == "mine" for row in rows)


def test_writes_shards_with_custom_group_key_and_size(spark, tmp_path):
    documents_df = make_corpus(
        spark, [(n, "text", "en", f"site {n % 6}") for n in range(60)]
    )
    write_shards(
        assign_shards(documents_df, 3, F.col("source"), F.lit(1)), str(tmp_path / "out")
    )
    by_shard = spark.read.parquet(str(tmp_path / "out")).groupBy("shard")
    assert collect_sorted_rows(
        by_shard.agg(F.count_distinct("source"), F.max("slot"))
    ) == [(shard, 2, 19) for shard in range(3)]


def test_empty_corpus_returns_no_assignments(empty_corpus):
    assert assign_shards(empty_corpus, 40).isEmpty()
