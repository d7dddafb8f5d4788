"""Candidate generation for a Jaccard similarity join by recursive splitting on sampled tokens.

Implements the chosen-path join of Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (ICDE 2018). Each set is embedded as a MinHash *signature*. Each bucket samples
about ``1 / threshold`` positions and splits on their MinHash values, so a pair at the threshold
collides in one child bucket on average, while less similar pairs separate quickly. Small buckets
are compared by brute force. Independent repetitions provide the target recall. Their number is
computed up front from the path survival probability, so they all run in the same Spark jobs.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize, materialize_and_count, union_by_name
from telemetry_marts.llm.columns import index_range, deterministic_uniform
from telemetry_marts.llm.lookups import left_join_lookup
from telemetry_marts.llm.ragged import RaggedArray
from telemetry_marts.llm.union_find import merge_roots
from telemetry_marts.llm.words import GOLDEN_RATIO_MULTIPLIER
from telemetry_marts.llm.workers import map_groups
from telemetry_marts.operators.joins import lookup_join

SIGNATURE_LENGTH = 128
MINHASH_DTYPE = np.dtype("<u2")

# Check bucket sizes only every few splits, since each check requires a shuffle.
SPLITS_PER_LEVEL = 4
MIN_LEVELS = 3

# Probability that a pair at the threshold has too few matching MinHash values to be a candidate.
SIGNATURE_MISS_PROBABILITY = 1e-5

ROWS_PER_TASK = 50_000
MIN_TASKS = 32

_MULTIPLIERS = (
    np.random.RandomState(0).randint(2**32, size=SIGNATURE_LENGTH, dtype=np.uint32) | 1
)


def compute_minhash_signatures(shingles: RaggedArray) -> np.ndarray:
    """Return one signature row per set. The match rate of two rows estimates Jaccard similarity."""
    values = (shingles.values >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    min_hashes = np.empty((SIGNATURE_LENGTH, len(shingles)), np.uint32)
    for multiplier, row in zip(_MULTIPLIERS, min_hashes):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, shingles.offsets[:-1], out=row)
    return (min_hashes.T * GOLDEN_RATIO_MULTIPLIER >> 48).astype(
        MINHASH_DTYPE, order="C"
    )


def required_repetitions(threshold: float, recall: float, depth: int) -> int:
    """Return the repetitions needed to reach ``recall`` at ``depth`` for pairs at the threshold."""
    agreement = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
    extra_prob, base_samples = math.modf(1 / threshold)
    survival = np.ones(SIGNATURE_LENGTH + 1)
    for _ in range(depth):
        child_miss_prob = 1 - agreement * survival
        survival = 1 - child_miss_prob**base_samples * (
            1 - extra_prob + extra_prob * child_miss_prob
        )
    probabilities = _agreement_probabilities(threshold)
    return next(
        n for n in count(1) if probabilities @ (1 - survival) ** n <= 1 - recall
    )


def find_candidate_edges(
    signatures: DataFrame, threshold: float, recall: float, max_leaf_size: int
) -> DataFrame:
    """Return ``(source, target)`` edges connecting sets that may meet the similarity threshold.

    A similar pair may be connected only transitively. Each task emits just enough edges to connect
    its matches, so the edge count stays linear regardless of how many sets are similar.

    Args:
        signatures: Materialized DataFrame with a unique ``node`` and its ``signature``.
        max_leaf_size: Maximum bucket size to compare by brute force.
    """
    # At this depth, even sets that all share half their tokens end up in small buckets.
    levels = max(
        math.ceil(math.log2(signatures.count() / max_leaf_size + 1) / SPLITS_PER_LEVEL),
        MIN_LEVELS,
    )
    repetitions = required_repetitions(
        threshold, recall + SIGNATURE_MISS_PROBABILITY, levels * SPLITS_PER_LEVEL
    )
    min_agreement = int(
        np.searchsorted(
            np.cumsum(_agreement_probabilities(threshold)), SIGNATURE_MISS_PROBABILITY
        )
    )

    members = signatures.withColumn("path", F.explode(index_range(F.lit(repetitions))))
    edge_dfs, leaf_dfs, leaf_row_count = [], [], 0
    for levels_left in reversed(range(levels)):
        for _ in range(SPLITS_PER_LEVEL):
            members = _split_buckets(members, threshold)
        collisions, row_count = materialize_and_count(
            _drop_singleton_buckets(members).join(signatures, "node")
        )
        leaf_dfs.append(collisions.filter(F.col("size") <= max_leaf_size))
        leaf_row_count += row_count
        large_buckets = collisions.filter(F.col("size") > max_leaf_size)
        if large_buckets.isEmpty():
            break
        # At the last level, link all remaining members to their pivot and defer to exact comparison.
        neighbor_threshold = (
            math.floor(threshold * SIGNATURE_LENGTH) if levels_left else 0
        )
        pivot_edges, members = _extract_pivot_neighbors(
            large_buckets, neighbor_threshold, min_agreement
        )
        edge_dfs.append(pivot_edges)
        signatures = members.select("node", "signature").distinct()

    task = F.pmod("path", F.lit(max(leaf_row_count // ROWS_PER_TASK, MIN_TASKS))).alias(
        "task"
    )
    leaf_members = union_by_name(leaf_dfs).select(task, "path", "node", "signature")
    leaf_edges = map_groups(
        leaf_members,
        ["task"],
        partial(_compare_all_pairs, min_agreement),
        "source long, target long",
    )
    return materialize(
        union_by_name([*edge_dfs, leaf_edges]).filter("source != target").distinct()
    )


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial probabilities that two signatures match in 0, 1, ... positions."""
    matches = np.arange(SIGNATURE_LENGTH + 1)
    coefficients = np.array([float(math.comb(SIGNATURE_LENGTH, k)) for k in matches])
    return (
        coefficients
        * similarity**matches
        * (1 - similarity) ** (SIGNATURE_LENGTH - matches)
    )


def _minhash_at(signature_col: str, position: Column) -> Column:
    return F.substring(
        signature_col, position * MINHASH_DTYPE.itemsize + 1, MINHASH_DTYPE.itemsize
    )


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to one child bucket per signature position sampled by its bucket."""
    num_samples = (1 / threshold + deterministic_uniform("path")).cast("int")
    sampled = members.withColumn("sample", F.explode(index_range(num_samples)))
    position = F.pmod(F.xxhash64("path", "sample"), F.lit(SIGNATURE_LENGTH)).cast("int")
    child_path = F.xxhash64("path", "sample", _minhash_at("signature", position))
    return sampled.select("node", "signature", child_path.alias("path"))


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add the bucket ``size`` and ``pivot`` node to other rows."""
    bucket_stats = F.expr("struct(count(*) AS size, min(node) AS pivot) AS note")
    buckets = (
        members.groupBy(F.col("path").alias("key"))
        .agg(bucket_stats)
        .filter("note.size > 1")
    )
    joined = left_join_lookup(
        members.select("path", "node"), F.col("path"), buckets, "bucket"
    )
    return joined.filter("bucket IS NOT NULL").select("path", "node", "bucket.*")


def _extract_pivot_neighbors(
    large_buckets: DataFrame, neighbor_threshold: int, enough: int
) -> tuple[DataFrame, DataFrame]:
    """Remove near-duplicates of each bucket's pivot, which splitting would never separate.

    Hamming distance between signatures obeys the triangle inequality. Any match for a removed
    member is therefore no farther from the pivot than that member's distance plus the maximum
    candidate distance. Linking the pivot to every member within this radius loses no pairs.

    Returns:
        The edges to the pivots, and the remaining members to split further.
    """
    pivots = large_buckets.filter("node = pivot").selectExpr(
        "path", "signature AS pivot_signature"
    )
    positions = index_range(F.lit(SIGNATURE_LENGTH))
    matches = F.filter(
        positions,
        lambda i: _minhash_at("signature", i) == _minhash_at("pivot_signature", i),
    )
    scored = lookup_join(large_buckets, pivots, ["path"], spread_by="node").select(
        "path", "node", "pivot", "signature", F.size(matches).alias("agreement")
    )
    scored = materialize(scored)
    is_neighbor = F.col("agreement") >= neighbor_threshold
    min_agreements = (
        scored.filter(is_neighbor)
        .groupBy("path")
        .agg(F.min("agreement").alias("farthest"))
    )
    within_radius = lookup_join(
        scored, min_agreements, ["path"], spread_by="node"
    ).filter(F.col("agreement") >= F.col("farthest") - (SIGNATURE_LENGTH - enough))
    return within_radius.selectExpr("node AS source", "pivot AS target"), scored.filter(
        ~is_neighbor
    )


def _compare_all_pairs(enough: int, buckets: pa.Table) -> pa.Table:
    """Compare all pairs within each small bucket, skipping pairs that are already connected."""
    buckets = buckets.sort_by("path")
    paths = buckets["path"].to_numpy()
    nodes, node_index = np.unique(buckets["node"].to_numpy(), return_inverse=True)
    signature_bytes = b"".join(buckets["signature"].to_numpy())
    signatures = np.frombuffer(signature_bytes, MINHASH_DTYPE).reshape(
        -1, SIGNATURE_LENGTH
    )
    remaining_in_bucket = (
        np.searchsorted(paths, paths, "right") - np.arange(len(paths)) - 1
    )

    roots = np.arange(len(nodes))
    for offset in range(1, remaining_in_bucket.max() + 1):
        rows = np.flatnonzero(remaining_in_bucket >= offset)
        rows = rows[roots[node_index[rows]] != roots[node_index[rows + offset]]]
        rows = rows[
            np.count_nonzero(signatures[rows] == signatures[rows + offset], axis=1)
            >= enough
        ]
        roots = merge_roots(roots, node_index[rows], node_index[rows + offset])
    is_linked = roots != np.arange(len(nodes))
    return pa.table({"source": nodes[is_linked], "target": nodes[roots[is_linked]]})
