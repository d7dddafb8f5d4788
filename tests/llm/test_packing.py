"""Tests for sequence packing against a reference best-fit, and for pack/unpack round trips."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from telemetry_marts.llm.packing import (
    Piece,
    pack_best_fit,
    pack_documents,
    unpack_sequences,
)
from telemetry_marts.llm.queries import (
    BYTE_VOCABULARY,
    packed_pieces,
    load_training_vocabulary,
)
from telemetry_marts.llm.tokenizing import Vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
    reference_token_ids,
)


def reference_best_fit(lengths, capacity, max_open_bins):
    loads, closed = [], []
    for length in lengths:
        load = max((load for load in loads if load + length <= capacity), default=0)
        if load:
            loads.remove(load)
        if load + length == capacity:
            closed.append(capacity)
            continue
        if len(loads) == max_open_bins:
            closed.append(loads.pop(loads.index(max(loads))))
        loads.append(load + length)
    return closed + sorted(loads, reverse=True)


@pytest.mark.parametrize("open_bins", [1, 2, 7, 1000])
def test_best_fit_matches_reference(open_bins):
    lengths = random.Random(open_bins).choices(range(1, 101), k=800)
    bins = pack_best_fit(
        (Piece(0, 0, 0, length, b"") for length in lengths), 100, open_bins
    )
    loads = [sum(piece.length for piece in pieces) for pieces in bins]
    assert loads == reference_best_fit(lengths, 100, open_bins)


@pytest.mark.parametrize(("capacity", "end_id"), [(2048, 0), (61, None)])
def test_sequences_contain_every_token_exactly_once(odd_corpus, capacity, end_id):
    vocabulary = Vocabulary.named(BYTE_VOCABULARY, end_id)
    expected = Counter()
    for doc_id, text, _, _ in EDGE_CASE_DOCUMENTS:
        ids = reference_token_ids(vocabulary, text)
        ends = sorted(range(len(ids), 0, -capacity)) or [0]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece_index, start, *ids[start:end]] += 1

    sequences = pack_documents(odd_corpus, vocabulary, capacity, open_bins=4).coalesce(
        1
    )
    actual, token_counts = Counter(), Counter()
    for row in (
        unpack_sequences(sequences).orderBy("sequence_id", "offset", "length").collect()
    ):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
        actual[
            row.doc_id, row.piece, row.start, *np.frombuffer(row.ids, "<u4").tolist()
        ] += 1
    assert actual == expected
    assert max(token_counts.values()) == capacity
    assert dict(
        collect_sorted_rows(sequences.select("sequence_id", "n_tokens"))
    ) == dict(token_counts)


def test_splits_only_oversized_documents_with_remainder_first(spark):
    documents = make_corpus(
        spark, make_documents(" the" * count for count in (7, 8, 15))
    )
    pieces = unpack_sequences(
        pack_documents(documents, load_training_vocabulary(), capacity=8)
    )
    assert collect_sorted_rows(pieces.select("doc_id", "piece", "start", "length")) == [
        (0, 0, 0, 8),
        (1, 0, 0, 1),
        (1, 1, 1, 8),
        (2, 0, 0, 8),
        (2, 1, 8, 8),
    ]


def test_sample_corpus_packing_overhead_is_within_one_percent(spark, sample_feeds):
    totals = (
        packed_pieces(spark, sample_feeds)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert len(totals) <= 1.01 * math.ceil(sum(tokens for _, tokens in totals) / 2048)


def test_empty_corpus_produces_no_sequences(empty_corpus):
    assert pack_documents(empty_corpus, load_training_vocabulary()).isEmpty()
