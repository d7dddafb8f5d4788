"""Test token length histogram statistics against a Python list of document lengths."""

import math
from fractions import Fraction

import pytest

from telemetry_marts.frames import materialize
from telemetry_marts.llm.queries import BYTE_VOCABULARY
from telemetry_marts.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from telemetry_marts.llm.tokenizing import Vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, reference_token_ids


@pytest.fixture(scope="module")
def lengths():
    vocabulary = Vocabulary.named(BYTE_VOCABULARY)
    return sorted(
        len(reference_token_ids(vocabulary, text))
        for _, text, _, _ in EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="module")
def histogram(odd_corpus):
    return materialize(
        compute_length_histogram(odd_corpus, Vocabulary.named(BYTE_VOCABULARY))
    )


def test_histogram_has_counts_and_suffix_sums_per_length(histogram, lengths):
    assert collect_sorted_rows(histogram) == [
        (
            length,
            lengths.count(length),
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            len(lengths),
            sum(lengths),
            sum(n <= length for n in lengths) / len(lengths),
            sum(min(n, length) for n in lengths),
        )
        for length in sorted(set(lengths))
    ]


def test_quantiles_use_nearest_rank(histogram, lengths):
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    ranks = [max(math.ceil(Fraction(str(p)) * len(lengths)), 1) for p in probabilities]
    expected = [(p, lengths[rank - 1]) for p, rank in zip(probabilities, ranks)]
    assert (
        collect_sorted_rows(compute_length_quantiles(histogram, probabilities))
        == expected
    )


def test_computes_truncation_totals_for_arbitrary_context_limits(histogram, lengths):
    limits = sorted({0, 1, lengths[20], lengths[20] + 1, 2048, 10**12})
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert collect_sorted_rows(compute_truncation_totals(histogram, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]


def test_empty_corpus_returns_empty_histogram_and_totals(empty_corpus):
    histogram_df = compute_length_histogram(
        empty_corpus, Vocabulary.named(BYTE_VOCABULARY)
    )
    assert (
        collect_sorted_rows(histogram_df)
        == collect_sorted_rows(compute_truncation_totals(histogram_df, [8]))
        == []
    )
