"""Test top-k inner product search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetry_marts.llm.kd_tree import NO_ID, NO_SCORE, KdTree, TopKHits
from telemetry_marts.llm.vector_search import quantize, top_inner_products
from tests.comparing import sort_rows, collect_sorted_rows

MAX_INT64 = 2**63 - 1


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors_df.withColumns(
        dict.fromkeys(["score", "rank", "shard", "query_id"], F.lit("mine"))
    )


def brute_force_search(queries, vectors, k):
    def filter_valid(rows):
        return [
            (n, tuple(v))
            for n, v in rows
            if n is not None and v is not None and None not in v
        ]

    def compute_score(left, right):
        return max(min(sum(a * b for a, b in zip(left, right)), MAX_INT64), -MAX_INT64)

    hits = []
    for query_id, query in set(filter_valid(queries)):
        ranked = sorted(
            (-compute_score(query, v), n)
            for n, v in filter_valid(vectors)
            if n != query_id
        )
        hits += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(hits)


def test_matches_brute_force_across_shards_and_blocks_with_ties_and_skew(
    spark, large_cluster
):
    rng = random.Random(0)
    rows = [
        (n, [2, 2, -1] if n % 3 else rng.choices(range(-3, 4), k=3))
        for n in range(-50, 550)
    ]
    queries_df = make_vectors_df(spark, rows[::10])
    vectors_df = make_vectors_df(spark, rows)
    hits_df = top_inner_products(
        queries_df, vectors_df, 7, shard_rows=50, block_rows=25, leaf_size=4
    )
    assert collect_sorted_rows(hits_df) == brute_force_search(rows[::10], rows, 7)


def test_matches_brute_force_on_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-5]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9]),
    ]
    rows += [
        (5, [2**30 + 1, 1, 7]),
        (6, [2**30 + 3]),
        (MAX_INT64, [MAX_INT64, -MAX_INT64]),
        (7, [0, 0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    hits_df = top_inner_products(vectors_df, vectors_df, 20, leaf_size=1)
    assert collect_sorted_rows(hits_df) == brute_force_search(rows, rows, 20)


@pytest.mark.parametrize(
    ("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_empty_queries_or_vectors_return_no_hits(spark, queries, vectors):
    assert top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, vectors), 3
    ).isEmpty()


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    values = [-0.001, 0.999, -0.5, math.nan, math.inf, -math.inf, None]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize(F.col("embedding"), 64)).first()[0] == [
        -1,
        63,
        -32,
        *[None] * 4,
    ]


def test_bounding_boxes_and_external_score_bound_prune_most_points():
    points = np.random.default_rng(0).integers(-1000, 1000, size=(5000, 3))
    tree = KdTree(np.arange(5000), points, leaf_size=16)
    queries = points[:1]

    def count_comparisons(min_score):
        top_hits = TopKHits(5, np.array([min_score]), np.array([NO_ID]))
        return tree.search(np.array([0]), queries, top_hits)

    assert 0 < count_comparisons(NO_SCORE) < 500
    assert count_comparisons(10**9) == 0
