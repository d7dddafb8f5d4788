"""Tests for near-duplicate clusters and link counts against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from telemetry_marts.frames import materialize
from telemetry_marts.llm import chosen_path, exact_links, near_duplicates
from telemetry_marts.llm.exact_links import JaccardSimilarity
from telemetry_marts.llm.near_duplicates import (
    drop_near_duplicates,
    assign_similarity_classes,
)
from telemetry_marts.llm.queries import near_duplicate_classes, read_table
from telemetry_marts.llm.words import hash_shingles, hash_words
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
    random_text,
)


def reference_duplicate_clusters(documents, width=5, percent=80):
    shingle_sets = []
    for _, text, *_ in documents:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        )
    link_counts = [0] * len(shingle_sets)
    clusters = [{row} for row in range(len(shingle_sets))]
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for row in (merged := clusters[left] | clusters[right]):
                clusters[row] = merged
    cluster_ids = (
        min({documents[row][0] for row in rows} - {None}, default=None)
        for rows in clusters
    )
    return sort_rows(
        zip((document[0] for document in documents), cluster_ids, link_counts)
    )


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_groups():
    """Build a dense cluster with outliers, a similarity chain, and texts sharing only a passage."""
    variants = [
        apply_random_edits(random_text("flood", 200), seed, 1 + seed % 7 // 2)
        for seed in range(150)
    ]
    chain_words = random_text("chain", 500).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    overlapping = [
        f"{random_text('passage', 90)} {random_text(seed, 15 + seed)}"
        for seed in range(80)
    ]
    return make_documents(
        [*variants, *variants[:9], *variants[:2], *chain, *overlapping]
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample_feeds):
    documents = read_table(spark, sample_feeds).select("doc_id", "text").collect()
    assert collect_sorted_rows(
        near_duplicate_classes(spark, sample_feeds)
    ) == reference_duplicate_clusters(documents)


@pytest.mark.parametrize("narrow", [0, 1000], ids=["partner blocks", "every block"])
def test_finds_all_links_in_large_buckets_and_groups(
    spark, large_cluster, monkeypatch, narrow
):
    monkeypatch.setattr(exact_links, "NARROW_RIM_BLOCKS", narrow)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    monkeypatch.setattr(exact_links, "BLOCK_TEXTS", 16)
    assert collect_sorted_rows(
        assign_similarity_classes(make_corpus(spark, make_near_duplicate_groups()))
    ) == reference_duplicate_clusters(make_near_duplicate_groups())


@pytest.mark.parametrize("block_texts", [1, 16])
def test_deduplication_finds_same_clusters_without_link_counts(
    spark, monkeypatch, block_texts
):
    monkeypatch.setattr(exact_links, "BLOCK_TEXTS", block_texts)
    documents = make_near_duplicate_groups()[:: 5 if block_texts == 1 else 1]
    documents += make_documents(
        (apply_random_edits(random_text("flood", 200), seed, 6) for seed in range(9)),
        first_id=900,
    )
    representatives = {
        (cluster_id,) for _, cluster_id, _ in reference_duplicate_clusters(documents)
    }
    deduplicated = drop_near_duplicates(make_corpus(spark, documents))
    assert collect_sorted_rows(deduplicated.select("doc_id")) == sorted(representatives)


def test_custom_shingle_width_and_threshold(spark):
    clusters = assign_similarity_classes(
        make_corpus(spark, make_near_duplicate_groups()),
        JaccardSimilarity(words=3, threshold=0.6),
    )
    assert collect_sorted_rows(clusters) == reference_duplicate_clusters(
        make_near_duplicate_groups(), width=3, percent=60
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [random_text("on", 104), random_text("on", 84).replace("a", "A")]
    texts += [random_text("off", 104), random_text("off", 83)]
    clusters = assign_similarity_classes(make_corpus(spark, make_documents(texts)))
    assert collect_sorted_rows(clusters) == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]


@pytest.mark.parametrize("recall", [0.5, 0.99])
def test_candidate_search_meets_target_recall(spark, recall):
    texts = pa.array(
        random_text(seed, num_words) for seed in range(1500) for num_words in (54, 44)
    )
    signatures = chosen_path.compute_minhash_signatures(
        hash_shingles(hash_words(texts), 5)
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.005)

    table = pa.table(
        {
            "node": range(len(signatures)),
            "signature": [row.tobytes() for row in signatures],
        }
    )
    edges = chosen_path.find_candidate_edges(
        materialize(spark.createDataFrame(table)), 0.8, recall, 256
    )
    assert (
        edges.filter("source div 2 = target div 2").count()
        == edges.count()
        >= recall * 1500
    )


def test_edge_case_clusters_match_brute_force(odd_corpus):
    assert collect_sorted_rows(
        assign_similarity_classes(odd_corpus)
    ) == reference_duplicate_clusters(EDGE_CASE_DOCUMENTS)


def test_keeps_one_row_per_cluster(odd_corpus):
    extra_values = ("mine",) * len(CONFLICTING_COLUMNS)
    expected = {
        row + extra_values for row in EDGE_CASE_DOCUMENTS if row[0] not in (3, 101, 102)
    }
    assert collect_sorted_rows(drop_near_duplicates(odd_corpus)) == sort_rows(expected)


def test_empty_corpus_produces_empty_result(empty_corpus):
    assert drop_near_duplicates(empty_corpus).isEmpty()
