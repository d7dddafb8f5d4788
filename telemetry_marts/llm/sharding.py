"""Partition documents into size-balanced shards, keeping each group in a single shard.

Groups are ordered by hash and split into contiguous ranges that minimize the largest shard size.
Sizes, running totals and slots are computed with DataFrame operations; the boundary search collects
only the few hundred groups around each split point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import materialize, unique_column_name
from telemetry_marts.llm.columns import document_key, text_or_empty
from telemetry_marts.llm.minimax_cuts import Extent, find_minimax_cuts

ROW_OVERHEAD_BYTES = 16

# Leading hash bits that define a range. Running totals are computed within, then across, ranges.
RANGE_BITS = 12

# Looking up a split point fetches the page that contains it and the two adjacent pages.
GROUPS_PER_PAGE = 128

# A shard's rows are numbered in bounded-size buckets, so no single task gets a whole shard or group.
BUCKET_SIZE = 32 * 2**20
MIN_BUCKETS = 32


def assign_shards(
    documents: DataFrame,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and gapless zero-based ``slot`` in the shard.

    Slots are assigned by document hash, so each shard is in pseudorandom order and a group is spread
    throughout its shard. Null and empty texts form one group. Every row gets its own slot, including
    duplicates and rows with null ids. With fewer groups than shards, some shards stay empty. An
    empty corpus returns no rows.

    Args:
        group: Grouping key; documents with the same value share a shard. Defaults to the text.
        size: Integer size, clamped to at least 1. Defaults to the text's UTF-8 byte length plus 16.
    """
    if shards < 1:
        raise UsageError(f"shards must be at least 1, got {shards}")
    if size is None:
        size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    size = F.greatest(size.cast("long"), F.lit(1))
    group_hash = F.xxhash64(text_or_empty() if group is None else group)
    doc_hash = F.xxhash64(document_key())
    sizes_df = materialize(
        documents.select(
            group_hash.alias("digest"), size.alias("size"), doc_hash.alias("scatter")
        )
    )

    max_shard_size, boundary_hashes = _plan_shards(
        _compute_group_offsets(sizes_df), shards
    )
    num_buckets = max(max_shard_size // BUCKET_SIZE, MIN_BUCKETS)
    boundaries = F.lit(boundary_hashes).cast("array<long>")

    def get_bucket_id(group_hash: Column, doc_hash: Column) -> Column:
        shard = F.size(F.filter(boundaries, lambda boundary: boundary <= group_hash))
        return shard.cast("long") * num_buckets + F.pmod(doc_hash, F.lit(num_buckets))

    bucket_col = unique_column_name(documents, "cell")
    offset_col = unique_column_name(documents, "first_slot")
    shard = F.expr(f"int({bucket_col} div {num_buckets})")
    counts_df = sizes_df.groupBy(
        get_bucket_id(F.col("digest"), F.col("scatter")).alias(bucket_col)
    ).count()
    running_count = F.sum("count").over(Window.partitionBy(shard).orderBy(bucket_col))
    offsets_df = counts_df.select(
        bucket_col, (running_count - F.col("count")).alias(offset_col)
    )

    bucketed_df = documents.withColumn(
        bucket_col, get_bucket_id(group_hash, doc_hash)
    ).join(offsets_df, bucket_col)
    row_in_bucket = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(doc_hash)
    )
    new_columns = {
        "size": size,
        "shard": shard,
        "slot": F.col(offset_col) + row_in_bucket - 1,
    }
    return bucketed_df.withColumns(new_columns).drop(bucket_col, offset_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )


def _compute_group_offsets(sizes_df: DataFrame) -> DataFrame:
    """Return each group's ``digest`` with its cumulative ``start`` and ``end`` offsets in hash order."""
    groups_df = sizes_df.groupBy("digest").agg(F.sum("size").alias("size"))
    hash_range = F.shiftright("digest", 64 - RANGE_BITS).alias("range")
    ranges_df = sizes_df.groupBy(hash_range).agg(F.sum("size").alias("size"))
    range_starts_df = ranges_df.selectExpr(
        "range", "sum(size) OVER (ORDER BY range) - size AS before"
    )
    end = F.col("before") + F.sum("size").over(
        Window.partitionBy("range").orderBy("digest")
    )
    offsets_df = (
        groups_df.select("*", hash_range)
        .join(F.broadcast(range_starts_df), "range")
        .withColumn("end", end)
    )
    return materialize(offsets_df.selectExpr("digest", "end - size AS start", "end"))


def _plan_shards(groups_df: DataFrame, shards: int) -> tuple[int, list[int]]:
    """Return the largest shard size and the starting group hash of each shard after the first."""
    num_groups, total_size = groups_df.agg(F.count("*"), F.max("end")).first()
    page = F.shiftright(
        "digest", 64 - max((num_groups // GROUPS_PER_PAGE).bit_length(), 1)
    )
    paged_df = groups_df.withColumn("page", page)
    hash_by_offset: dict[int, int] = {}

    def fetch_nearby_groups(offsets: Sequence[int]) -> list[Extent]:
        targets = F.lit(list(offsets)).cast("array<long>")
        has_target = F.exists(
            targets, lambda offset: (F.col("start") <= offset) & (offset < F.col("end"))
        )
        page_ids_df = paged_df.filter(has_target).selectExpr(
            "explode(sequence(page - 1, page + 1)) AS page"
        )
        nearby_groups = paged_df.join(
            F.broadcast(page_ids_df), "page", "left_semi"
        ).collect()
        hash_by_offset.update((group.start, group.digest) for group in nearby_groups)
        return [(group.start, group.end) for group in nearby_groups]

    max_shard_size, split_offsets = find_minimax_cuts(
        total_size or 0, shards, fetch_nearby_groups
    )
    return max_shard_size, [
        hash_by_offset[offset] for offset in split_offsets if offset in hash_by_offset
    ]
