"""Count exact Jaccard links within candidate groups without materializing the pairs.

A group that fits in one block is compared in a single task. Larger groups are split into blocks,
and each task compares a pair of blocks (a *tile*). Pairs within a group's *core* are skipped, so
many near-duplicates of one text take linear time. Only the non-core texts (the *rim*) are compared
with the other blocks. When counting links, the core contains texts close enough to the group's
consensus that any two must be similar. When only connected components are needed, it contains all
texts found to be connected through one sample block.

In groups with many rim blocks, each text is sent only to the blocks selected by the prefix filter.
This keeps the cost linear for sparsely connected groups too, such as a chain of revisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import estimate_size_bytes, materialize, union_by_name
from telemetry_marts.llm.columns import index_range
from telemetry_marts.llm.prefix_filter import partner_blocks
from telemetry_marts.llm.union_find import merge_roots
from telemetry_marts.llm.words import hash_shingles, hash_words
from telemetry_marts.llm.workers import (
    Batches,
    map_batches,
    map_groups,
    slice_text_batches,
)
from telemetry_marts.operators.graphs import connected_components
from telemetry_marts.operators.joins import lookup_join

BLOCK_TEXTS = 512
SHINGLES_PER_BLOCK = 1_000_000
MAX_MATRIX_CELLS = 4_000_000

# Up to this many rim blocks, comparing all of them is cheaper than running the prefix filter.
NARROW_RIM_BLOCKS = 8

# Send small groups to Python in batches of about this size to amortize per-call overhead.
TILE_BATCH_BYTES = 2**20
MIN_TILE_BATCHES = 32
SHINGLE_BYTES = 8

TILE_KEYS = ("group", "left", "right")

ShingleSets = Sequence[np.ndarray]
CoreRule = Callable[[ShingleSets, ShingleSets, Fraction], np.ndarray]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard index of their word shingles meets the threshold."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.5 <= self.threshold <= 1:
            raise UsageError(
                "Shingles need at least one word, and a threshold from 0.5 to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so pairs exactly at the threshold count as similar."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingle_sets(self, batches: Batches) -> list[np.ndarray]:
        word_hashes = (
            hash_words(batch["text"]) for batch in slice_text_batches(batches)
        )
        return [
            _sorted_unique(row)
            for hashes in word_hashes
            for row in hash_shingles(hashes, self.words)
        ]


def required_block_count(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by texts matching ``condition``."""
    blocks_by_shingles = (
        F.sum(F.when(condition, F.col("n_shingles"))) / SHINGLES_PER_BLOCK
    )
    text_count = F.count_if(condition)
    return F.least(
        F.ceil(F.greatest(text_count / BLOCK_TEXTS, blocks_by_shingles)), text_count
    ).cast("int")


def compute_exact_links(
    candidates: DataFrame, similarity: JaccardSimilarity, counted: bool = True
) -> DataFrame:
    """Return the component ``root`` and ``links`` count for each ``node`` similar to another node.

    Args:
        candidates: Materialized DataFrame with each node's ``text``, ``n_shingles``, ``copies``
            (the weight of a link to it), ``group`` and ``blocks`` (the group's block count).
        counted: If false, the components are the same, but ``links`` is only guaranteed positive.
    """
    num_batches = max(
        estimate_size_bytes(candidates) // TILE_BATCH_BYTES, MIN_TILE_BATCHES
    )
    single_tile_cols = {name: F.lit(0) for name in ("block", "left", "right")}
    small_groups = candidates.filter("blocks = 1").withColumns(single_tile_cols)
    links = materialize(
        _compare_tiles(
            small_groups, F.pmod(F.xxhash64("group"), F.lit(num_batches)), similarity
        )
    )
    large_groups = candidates.filter("blocks > 1")
    if large_groups.isEmpty():
        return links
    members = _with_core_flag(
        large_groups,
        similarity,
        _is_near_consensus if counted else _matches_largest_component,
    )
    return links.unionByName(_link_large_groups(materialize(members), similarity))


def _link_large_groups(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    in_core = F.col("in_core")
    group_stats = members.groupBy("group").agg(
        required_block_count(~in_core).alias("rim_blocks"),
        required_block_count(in_core).alias("core_blocks"),
        F.expr("sum(copies) FILTER (WHERE in_core) AS core_copies"),
        F.expr("min(node) FILTER (WHERE in_core) AS core_root"),
    )
    group_stats = materialize(group_stats)
    members = lookup_join(members, group_stats, ["group"], spread_by="node")
    core_links = members.filter(in_core).selectExpr(
        "node", "core_root AS root", "core_copies - copies AS links"
    )

    rim_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(in_core, rim_blocks + _assign_block(core_blocks)).otherwise(
        _assign_block(rim_blocks)
    )
    members = members.withColumn("block", block)
    use_prefix_filter = rim_blocks > NARROW_RIM_BLOCKS
    link_dfs = [
        core_links,
        _compare_all_blocks(members.filter(~use_prefix_filter), similarity),
    ]
    if not group_stats.filter(use_prefix_filter).isEmpty():
        link_dfs.append(
            _compare_candidate_blocks(members.filter(use_prefix_filter), similarity)
        )

    partial_links = materialize(union_by_name(link_dfs))
    edges = partial_links.filter("node != root").selectExpr(
        "node AS source", "root AS target"
    )
    components = connected_components(edges).withColumnRenamed("component", "root")
    return (
        partial_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )


def _compare_all_blocks(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    other_blocks = index_range(F.expr("rim_blocks + if(in_core, 0, core_blocks)"))
    tiles = _with_tile_keys(members.withColumn("other", F.explode(other_blocks)))
    return _compare_tiles(tiles, F.xxhash64(*TILE_KEYS), similarity)


def _compare_candidate_blocks(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compare the tiles selected by the prefix filter, in batches since most contain few texts."""
    candidate_blocks = partner_blocks(
        _compute_shingles(members, similarity), similarity.ratio
    )
    assignments = members.join(candidate_blocks, "node").filter(
        "NOT in_core OR other < rim_blocks"
    )
    size_bytes = SHINGLE_BYTES * (assignments.agg(F.sum("n_shingles")).first()[0] or 0)
    batch_id = F.pmod(
        F.xxhash64(*TILE_KEYS),
        F.lit(max(size_bytes // TILE_BATCH_BYTES, MIN_TILE_BATCHES)),
    )
    return _compare_tiles(_with_tile_keys(assignments), batch_id, similarity)


def _with_tile_keys(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr(
        "*", "least(block, other) AS left", "greatest(block, other) AS right"
    )


def _compute_shingles(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = [
                shingles.view(np.int64) for shingles in similarity.shingle_sets([batch])
            ]
            yield batch.drop_columns("text").append_column("shingles", pa.array(sets))

    texts = members.select("node", "group", "block", "text")
    return map_batches(
        texts, shingle_batches, "node long, group long, block int, shingles array<long>"
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks).cast("int")


def _with_core_flag(
    candidates: DataFrame, similarity: JaccardSimilarity, core_rule: CoreRule
) -> DataFrame:
    """Add ``in_core`` by evaluating each block against the same sample: its group's first block."""
    base_schema = candidates.select(
        "node", "group", "copies", "n_shingles", "text"
    ).schema

    def flag_core_members(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("node")
        block_ids = blocks["block"].to_numpy()
        sample, target = (
            blocks.filter(block_ids == n) for n in (0, blocks["judged"][0].as_py())
        )
        sets = (
            similarity.shingle_sets(table.to_batches()) for table in (sample, target)
        )
        flags = (
            core_rule(*sets, similarity.ratio)
            if len(sample)
            else np.zeros(len(target), bool)
        )
        return target.select(base_schema.names).append_column(
            "in_core", pa.array(flags, pa.bool_())
        )

    target_blocks = F.when(F.col("block") == 0, index_range(F.col("blocks"))).otherwise(
        F.array("block")
    )
    assignments = candidates.withColumn("block", _assign_block(F.col("blocks")))
    assignments = assignments.withColumn("judged", F.explode(target_blocks))
    return map_groups(
        assignments,
        ["group", "judged"],
        flag_core_members,
        f"{base_schema.toDDL()}, in_core boolean",
    )


def _is_near_consensus(
    sample: ShingleSets, texts: ShingleSets, ratio: Fraction
) -> np.ndarray:
    """Flag texts within half the maximum distance of the sample's consensus (majority) shingles.

    Jaccard distance obeys the triangle inequality, so all flagged texts are pairwise similar.
    """
    shingles, doc_frequencies = np.unique(np.concatenate(sample), return_counts=True)
    consensus = shingles[2 * doc_frequencies > len(sample)]
    rows = np.arange(len(texts) + 1)
    return _similar_pair_mask([consensus, *texts], rows[:1], rows[1:], (1 + ratio) / 2)[
        0
    ]


def _matches_largest_component(
    sample: ShingleSets, texts: ShingleSets, ratio: Fraction
) -> np.ndarray:
    """Flag texts similar to any member of the sample's largest connected component."""
    rows = np.arange(len(sample) + len(texts))
    is_similar = _similar_pair_mask([*sample, *texts], rows[: len(sample)], rows, ratio)
    roots = merge_roots(rows[: len(sample)], *np.nonzero(is_similar[:, : len(sample)]))
    return is_similar[roots == np.bincount(roots).argmax(), len(sample) :].any(axis=0)


def _compare_tiles(
    tiles: DataFrame, batch_id: Column, similarity: JaccardSimilarity
) -> DataFrame:
    batched_tiles = tiles.select(
        batch_id.alias("lot"), *TILE_KEYS, "block", "node", "copies", "text"
    )
    compare = partial(_compare_tile_batch, similarity)
    return map_groups(
        batched_tiles, ["lot"], compare, "node long, root long, links long"
    )


def _compare_tile_batch(similarity: JaccardSimilarity, lot: pa.Table) -> pa.Table:
    """Compute links between each tile's left and right blocks, which may be the same block."""
    lot = lot.sort_by([(name, "ascending") for name in (*TILE_KEYS, "node")])
    nodes, copies, blocks = (
        lot[name].to_numpy() for name in ("node", "copies", "block")
    )
    tile_keys = np.column_stack([lot[name].to_numpy() for name in TILE_KEYS])
    sets = similarity.shingle_sets(lot.to_batches())

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    tile_starts = np.flatnonzero(np.diff(tile_keys, axis=0).any(axis=1)) + 1
    for start, end in pairwise([0, *tile_starts, len(nodes)]):
        left, right = (
            np.flatnonzero(blocks[start:end] == block_id)
            for block_id in tile_keys[start, 1:]
        )
        is_similar = _similar_pair_mask(sets[start:end], left, right, similarity.ratio)
        link_counts[start + left] = is_similar @ copies[start + right]
        link_counts[start + right] = copies[start + left] @ is_similar
        rows, columns = np.nonzero(is_similar)
        tile_roots = merge_roots(np.arange(end - start), left[rows], right[columns])
        roots[start:end] = nodes[start + tile_roots]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _similar_pair_mask(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray, ratio: Fraction
) -> np.ndarray:
    """Flag ``left`` x ``right`` index pairs with similarity >= ``ratio``, excluding self-pairs."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersection_sizes = _intersection_sizes(sets, left, right)
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    return (intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator) & (
        left[:, None] != right
    )


def _intersection_sizes(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices. Not valid for self-pairs."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[
        order
    ]
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    column_count = columns[-1] + 1 if len(columns) else 0
    chunk_width = MAX_MATRIX_CELLS // len(sets) + 1
    for start in range(0, column_count, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, column_count - start)), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Several times faster than ``np.unique`` on random numbers."""
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]
