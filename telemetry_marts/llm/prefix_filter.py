"""Prefix filtering: find each set's candidate blocks in a large group without enumerating pairs.

Order each set's shingles by ascending frequency. The first shingle that two similar sets share is
followed by all their other shared shingles, so it occurs early in both: in their *prefixes*, and in
the even shorter *head* (indexing prefix) of the smaller set (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", WWW 2008). The filter therefore has no false negatives.

Texts in a long similarity chain match only their neighbours' blocks. Pages that fill a shared
template with unique words have only those words in their heads, so they match no block.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import frees_its_steps, materialize
from telemetry_marts.operators.joins import lookup_join

SHINGLE_KEYS = ["group", "shingle"]

# Sets of blocks are stored as bitmaps, with one long per *page* of blocks.
PAGE_SIZE = 64


@frees_its_steps
def partner_blocks(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each ``node`` with every block (``other``) of its group that may hold a similar set.

    If two sets meet the similarity threshold ``ratio``, each is paired with the other's block.
    Empty sets have no candidates.

    Args:
        sets: A unique ``node`` with its ``group``, zero-based ``block`` and distinct ``shingles``.
    """
    prefixes = materialize(_get_shared_prefix_shingles(sets, ratio))
    block_bit = f"shiftleft(1L, block % {PAGE_SIZE})"
    inverted_index = prefixes.groupBy(
        *SHINGLE_KEYS, F.expr(f"int(block div {PAGE_SIZE}) AS page")
    ).agg(
        F.expr(f"bit_or({block_bit}) AS by_prefix"),
        F.expr(f"bit_or(if(in_head, {block_bit}, 0)) AS by_head"),
    )
    bitmaps = (
        lookup_join(
            prefixes, materialize(inverted_index), SHINGLE_KEYS, spread_by="node"
        )
        .groupBy("node", "page")
        .agg(F.expr("bit_or(if(in_head, by_prefix, by_head)) AS bits"))
    )
    bit_positions = F.expr(
        f"filter(sequence(0, {PAGE_SIZE - 1}), place -> bit_get(bits, place) = 1)"
    )
    exploded = bitmaps.withColumn("place", F.explode(bit_positions))
    return exploded.selectExpr("node", f"page * {PAGE_SIZE} + place AS other")


def _get_shared_prefix_shingles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the prefix shingles that also occur in another set, with an ``in_head`` flag."""
    sets_with_size = materialize(
        sets.withColumn("size", F.size("shingles").cast("long"))
    )
    shingles = sets_with_size.select(
        "node", "group", "block", "size", F.explode("shingles").alias("shingle")
    )
    shared_counts = materialize(
        shingles.groupBy(*SHINGLE_KEYS).count().filter("count > 1")
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_length = F.row_number().over(frequency_window).cast("long")
    ranked = lookup_join(
        shingles, shared_counts, SHINGLE_KEYS, spread_by="node"
    ).withColumn("rest", suffix_length)
    numerator, denominator = ratio.as_integer_ratio()
    return ranked.filter(f"rest * {denominator} >= size * {numerator}").selectExpr(
        "node",
        "block",
        *SHINGLE_KEYS,
        f"rest * {denominator + numerator} >= size * {2 * numerator} AS in_head",
    )
