"""Tests that the prefix filter returns the block of every similar set, with few false positives."""

import random
from fractions import Fraction
from itertools import permutations

import pytest

from telemetry_marts.frames import create_summary_df
from telemetry_marts.llm.prefix_filter import partner_blocks

FOUR_FIFTHS = Fraction(4, 5)


def get_candidate_pairs(spark, sets, threshold=FOUR_FIFTHS):
    """Return the pairs that pass the filter, using one block per set so block IDs identify sets."""
    rows = (
        {"node": n, "group": 0, "block": n, "shingles": list(s)}
        for n, s in enumerate(sets)
    )
    df = create_summary_df(
        spark, rows, "node long, group long, block int, shingles array<long>"
    )
    return set(map(tuple, partner_blocks(df, threshold).collect()))


def similar_pairs(sets, threshold=FOUR_FIFTHS):
    pairs = permutations(enumerate(sets), 2)
    return {(m, n) for (m, a), (n, b) in pairs if len(a & b) >= threshold * len(a | b)}


@pytest.mark.parametrize("ratio", [Fraction(1, 2), FOUR_FIFTHS, Fraction(1)])
def test_no_false_negatives_with_many_ties(spark, ratio):
    rng = random.Random(0)
    sets = [set(rng.sample(range(-6, 6), rng.randint(1, 12))) for _ in range(200)]
    candidates = get_candidate_pairs(spark, sets, ratio)
    assert set() < similar_pairs(sets, ratio) <= candidates
    assert candidates == {(right, left) for left, right in candidates}


def test_chain_candidates_are_limited_to_nearby_sets(spark):
    chain = [set(range(start, start + 100)) for start in range(0, 2400, 8)]
    candidates = get_candidate_pairs(spark, chain)
    assert similar_pairs(chain) <= candidates
    assert len(candidates) < 25 * len(chain)


def test_templated_pages_match_template_but_not_each_other(spark):
    template = set(range(-80, 0))
    pages = [template | set(range(100 * n, 100 * n + 11)) for n in range(150)]
    candidates = get_candidate_pairs(spark, [template, *pages])
    assert candidates - {(0, 0)} == similar_pairs([template, *pages])


def test_empty_sets_produce_no_candidates(spark):
    assert get_candidate_pairs(spark, [set(), set(), {1}]) == set()
