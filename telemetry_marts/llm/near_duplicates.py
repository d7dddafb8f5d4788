"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are first collapsed into a single graph node. The chosen-path join then generates
candidate edges between nodes, and exact similarities are computed within each connected component.
There are therefore no false positives, and a link can be missed only if no run connects its two
texts, directly or transitively.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import frees_its_steps, materialize, unique_column_name
from telemetry_marts.llm.chosen_path import (
    find_candidate_edges,
    compute_minhash_signatures,
)
from telemetry_marts.llm.columns import document_key, text_or_empty
from telemetry_marts.llm.exact_links import (
    JaccardSimilarity,
    required_block_count,
    compute_exact_links,
)
from telemetry_marts.llm.lookups import left_join_lookup, exclude_keys
from telemetry_marts.llm.words import hash_shingles, hash_words
from telemetry_marts.llm.workers import Batches, map_batches, slice_text_batches
from telemetry_marts.operators.graphs import connected_components
from telemetry_marts.operators.joins import lookup_join

SMALL_BUCKET = 256
MAX_RECALL = 0.9999


def assign_similarity_classes(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = 0.99,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and number of other similar rows (``n_links``).

    A class is a connected component of the similarity graph, identified by its smallest id (null
    only if all its ids are null). Words are lowercased, and the threshold is inclusive. A text
    shorter than a shingle matches only texts with the same words, so null, empty and blank texts
    form one class. Repeated rows count as duplicates. Only the id and text are read, and an empty
    corpus returns no rows.

    Args:
        recall: Minimum probability of finding a pair that is exactly at the threshold and falls in
            the largest buckets. At the default, such a pair in other buckets is missed about once
            in 10,000 times, and a more similar pair far less often.
    """
    clustered = _cluster_documents(documents, similarity, recall, counted=True)
    return clustered.selectExpr("key.doc_id", "leader.doc_id AS class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = 0.99,
) -> DataFrame:
    """Keep one row with the smallest id from each class of :func:`assign_similarity_classes`."""
    linked = _cluster_documents(documents, similarity, recall, counted=False).filter(
        "n_links > 0"
    )
    key_counts = linked.groupBy("key", F.expr("key = leader AS leads")).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    deduplicated = exclude_keys(documents, document_key(), duplicate_keys)

    # A leader shares its key with its repeated rows, so all of them were excluded. Restore one.
    repeated_leaders = duplicate_keys.filter("leads").selectExpr("key", "key AS note")
    if repeated_leaders.isEmpty():
        return deduplicated
    key_col = unique_column_name(documents, "key")
    leader_rows = left_join_lookup(
        documents, document_key(), repeated_leaders, key_col
    ).filter(F.isnotnull(key_col))
    return deduplicated.union(leader_rows.dropDuplicates([key_col]).drop(key_col))


@frees_its_steps
def _cluster_documents(
    documents: DataFrame, similarity: JaccardSimilarity, recall: float, counted: bool
) -> DataFrame:
    """Return each row's ``key``, its class representative's key (``leader``) and ``n_links``."""
    if not 0 < recall <= MAX_RECALL:
        raise UsageError(
            f"recall must be above 0 and at most {MAX_RECALL}, got {recall}"
        )
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = sketches.groupBy("digest").agg(
        F.count("*").alias("copies"),
        _min_id_key().alias("key"),
        *(F.any_value(name).alias(name) for name in ("n_shingles", "signature")),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    signatures = nodes.select("node", "signature")
    components = connected_components(
        find_candidate_edges(signatures, similarity.threshold, recall, SMALL_BUCKET)
    )
    nodes = nodes.drop("signature")
    links = compute_exact_links(
        _get_candidate_texts(texts, nodes, components), similarity, counted
    )

    linked_nodes = nodes.join(links, "node", "left").selectExpr(
        "digest",
        "key",
        "coalesce(root, node) AS root",
        "copies - 1 + nvl(links, 0) AS n_links",
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"))
    leaders = linked_nodes.groupBy("root").agg(_min_id_key().alias("leader"))
    assignments = lookup_join(linked_nodes, leaders, ["root"], "digest").select(
        "digest", "leader", "n_links"
    )
    rows = lookup_join(
        sketches.select("key", "digest"), assignments, ["digest"], "key", "left"
    )
    return rows.selectExpr(
        "key", "coalesce(leader, key) AS leader", "nvl(n_links, 0) AS n_links"
    )


def _min_id_key() -> Column:
    """Return an aggregate that selects the key with the smallest id, ordering null ids last."""
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's 128-bit word ``digest``, ``n_shingles`` and MinHash ``signature``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = hash_words(batch["text"])
            shingles = hash_shingles(words, similarity.words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": [xxhash.xxh3_128_digest(row) for row in words],
                    "n_shingles": shingles.lengths,
                    "signature": [
                        row.tobytes() for row in compute_minhash_signatures(shingles)
                    ],
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, digest binary, n_shingles long, signature binary"
    return map_batches(texts, sketch_batches, schema)


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return one text for each node that belongs to a candidate group."""
    members = materialize(
        nodes.join(components.withColumnRenamed("component", "group"), "node")
    )
    block_counts = members.groupBy("group").agg(
        required_block_count(F.lit(True)).alias("blocks")
    )
    member_lookup = lookup_join(
        members, block_counts, ["group"], spread_by="node"
    ).select(
        "key", F.struct("node", "group", "blocks", "copies", "n_shingles").alias("note")
    )
    matched = left_join_lookup(texts, F.col("key"), member_lookup, "member").filter(
        "member IS NOT NULL"
    )
    return materialize(matched.select("member.*", "text").dropDuplicates(["node"]))
