"""Exact top-k search by inner product, with a KD-tree per shard of the vectors.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and a task
searches one shard for one block. Shards are processed in rounds that grow geometrically. Each
query's k-th score becomes its threshold in the next round, where it prunes bounding boxes and
filters out lower-scoring hits before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import materialize, materialize_and_count
from telemetry_marts.llm.kd_tree import NO_ID, NO_SCORE, KdTree, TopKHits
from telemetry_marts.llm.workers import map_groups
from telemetry_marts.operators.grouping import top_per_key

ROUND_GROWTH_FACTOR = 8
QUERY_KEYS = ["query_id", "query_hash"]
HIT_COLUMNS = [*QUERY_KEYS, "vec_id", "score"]


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component; non-finite components become null."""
    doubles = embedding.cast("array<double>")
    return F.transform(
        doubles, lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 2048,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's ``k`` highest inner products, or all if there are fewer.

    Both inputs have a ``vec_id`` and an integer array ``vector``; no other column is read. Ties go
    to the smaller id, and a query never matches a vector with its own id. Rows with a null id,
    vector or component are ignored. Shorter vectors are zero-padded, and scores are clipped to the
    range of a long. Duplicate vectors match once per row, duplicate queries are deduplicated, and
    different queries that share an id are searched separately. If either input is empty, so is the
    result.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if min(k, shard_rows, block_rows, leaf_size) < 1:
        raise UsageError("k, shard_rows, block_rows and leaf_size must be at least 1")
    query_df, query_count = materialize_and_count(
        _filter_valid_vectors(queries).distinct()
    )
    vector_df = _filter_valid_vectors(vectors).withColumn(
        "lot", F.xxhash64(F.monotonically_increasing_id())
    )
    vector_df, vector_count = materialize_and_count(vector_df)
    num_blocks = max(math.ceil(query_count / block_rows), 1)
    num_shards = max(math.ceil(vector_count / shard_rows), 1)

    query_df = query_df.selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS query_hash", "vector"
    )
    query_df = query_df.withColumn(
        "block", F.pmod(F.xxhash64(*QUERY_KEYS), F.lit(num_blocks))
    )
    vector_df = vector_df.select(
        "vec_id", "vector", F.pmod("lot", F.lit(num_shards)).alias("shard")
    )
    search = partial(_search_shard, k, leaf_size)
    schema = ", ".join(f"{name} long" for name in HIT_COLUMNS)

    top_hits = query_df.limit(0).selectExpr(
        *QUERY_KEYS, "0L AS vec_id", "0L AS score", "0 AS rank"
    )
    for first, last in _plan_search_rounds(num_shards):
        if first > 0:
            top_hits = materialize(top_hits)
        thresholds = top_hits.filter(F.col("rank") == k).selectExpr(
            *QUERY_KEYS, "vec_id AS floor_id", "score"
        )
        round_queries = query_df.join(thresholds, QUERY_KEYS, "left").withColumn(
            "shard", _explode_range(first, last)
        )
        round_vectors = vector_df.filter(F.col("shard").between(first, last))
        tiles = round_vectors.withColumn(
            "block", _explode_range(0, num_blocks - 1)
        ).unionByName(round_queries, True)
        hits = map_groups(tiles, ["shard", "block"], search, schema).union(
            top_hits.select(HIT_COLUMNS)
        )
        top_hits = top_per_key(hits, QUERY_KEYS, [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))


def _plan_search_rounds(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive range of shards to search in each round."""
    first = 0
    while first < num_shards:
        end = min(max(first * ROUND_GROWTH_FACTOR, 1), num_shards)
        yield first, end - 1
        first = end


def _search_shard(k: int, leaf_size: int, tile: pa.Table) -> pa.Table:
    is_query = pc.is_valid(tile["query_id"]).to_numpy()
    if is_query.all() or not is_query.any():
        return pa.table({name: pa.array([], pa.int64()) for name in HIT_COLUMNS})
    matrix = _pad_vectors(tile["vector"].combine_chunks())
    queries = tile.filter(is_query)
    query_ids = queries["query_id"].to_numpy()
    threshold_scores = queries["score"].fill_null(NO_SCORE).to_numpy()
    top_hits = TopKHits(
        k, threshold_scores, queries["floor_id"].fill_null(NO_ID).to_numpy()
    )

    tree = KdTree(
        tile["vec_id"].filter(~is_query).to_numpy(), matrix[~is_query], leaf_size
    )
    tree.search(query_ids, matrix[is_query], top_hits)
    query_indices = np.nonzero(top_hits.is_hit)[0]
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "query_hash": queries["query_hash"].to_numpy()[query_indices],
            "vec_id": top_hits.ids[top_hits.is_hit],
            "score": top_hits.scores[top_hits.is_hit],
        }
    )


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
