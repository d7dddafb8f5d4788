"""Test text statistics against a Python reference and the MCD estimate against exhaustive search."""

import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from telemetry_marts.llm import robust_covariance
from telemetry_marts.llm.quality_rules import (
    drop_low_quality_documents,
    evaluate_quality,
)
from telemetry_marts.llm.queries import quality_verdicts, read_table
from telemetry_marts.llm.robust_covariance import chi_square_quantile, fit_mcd
from telemetry_marts.llm.text_statistics import with_text_statistics
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
    random_text,
)

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def reference_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(character.isupper() for character in text),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
        sum(first == second for first, second in pairwise(words)),
    )


def decorated(text):
    """Generate synthetic low-quality text by inserting symbols before each space."""
    return text.replace(" ", "### ")


def get_quality_results(documents_df, **kwargs):
    results_df = evaluate_quality(with_text_statistics(documents_df), **kwargs)
    return {row.doc_id: row for row in results_df.collect()}


def test_statistics_match_python_reference(spark):
    texts = [text for _, text, _, _ in EDGE_CASE_DOCUMENTS]
    texts += ["a " * count for count in (4, 5, 6, 50_000)]
    texts += [
        "a b c d e x a\tb\nc  d e y b c d e x",
        "A\n \n \nA\nA \nA\r\n\n<#>",
        "same\n" * 9000,
    ]
    stats_df = with_text_statistics(make_corpus(spark, make_documents(texts))).drop(
        "text", "lang", "source"
    )
    assert collect_sorted_rows(stats_df) == [
        (n, *reference_statistics(text or "")) for n, text in enumerate(texts)
    ]


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.5150, abs=1e-4)


def test_mcd_estimate_matches_exhaustive_search(spark, large_cluster, monkeypatch):
    monkeypatch.setattr(robust_covariance, "RINGS", 10_000)
    rng = np.random.default_rng(1)
    ridge = np.eye(2) * 0.2**2
    samples = {
        name: np.vstack(
            [
                rng.normal(size=(11, 2)) @ transform,
                rng.normal(outlier_mean, 3, size=(4, 2)),
            ]
        )
        for name, transform, outlier_mean in (
            ("even", np.eye(2), 30),
            ("slanted", [[1, 1], [0, 0.3]], -20),
        )
    }
    rows = [
        (name, point) for name, sample in samples.items() for point in sample.tolist()
    ]
    points_df = spark.createDataFrame(
        [*rows, ("too few", [0.0, 0.0])], ["group", "vector"]
    )
    models = {
        row.group: row
        for row in fit_mcd(points_df, [0.2, 0.2], 10, tolerance=1e-9).collect()
    }

    assert models.keys() == samples.keys()
    for name, sample in samples.items():
        # The consistency factors are for a bivariate normal distribution truncated at 50% and 97.5%.
        subsets = (sample[list(indices)] for indices in combinations(range(15), 9))
        fits = (
            (subset.mean(axis=0), 3.2589 * np.cov(subset.T, bias=True) + ridge)
            for subset in subsets
        )
        centre, covariance = min(fits, key=lambda fit: np.linalg.det(fit[1]))
        distances = (
            (sample - centre) @ np.linalg.inv(covariance) * (sample - centre)
        ).sum(axis=1)
        inliers = sample[distances < 7.3778]
        precision = np.linalg.inv(1.10447 * np.cov(inliers.T, bias=True) + ridge)
        assert models[name].centre == pytest.approx(inliers.mean(axis=0))
        assert models[name].precision == pytest.approx(precision.ravel(), rel=1e-3)


def test_detects_outliers_per_language_and_source(spark):
    clean_texts = [random_text(seed, 80 + seed) for seed in range(120)]
    noisy_texts = list(map(decorated, clean_texts))
    rows = [
        *make_documents([*clean_texts[:80], *noisy_texts[:30]], source="web"),
        *make_documents(
            [*noisy_texts[:35], clean_texts[0]], source="tables", first_id=200
        ),
        *make_documents([clean_texts[0], noisy_texts[0]], source=None, first_id=300),
        *make_documents([clean_texts[0], noisy_texts[0]], lang=None, first_id=400),
    ]
    results = get_quality_results(make_corpus(spark, rows))
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        *range(80, 110),
        235,
        301,
    }
    assert results[401].distance is None


def test_base_rules_at_threshold_boundaries(spark):
    repetitive_texts = [
        f"a b c d e {random_text(0, filler_words)} a b c d e"
        for filler_words in (39, 40)
    ]
    results = get_quality_results(
        make_corpus(
            spark,
            make_documents(
                [None, random_text(0, 9), random_text(0, 10), *repetitive_texts]
            ),
        )
    )
    assert [results[n].base_failed for n in range(5)] == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert all(row.kept != row.base_failed for row in results.values())


def test_heavy_duplication_does_not_flag_other_documents_as_outliers(spark):
    texts = [random_text("copied", 200)] * 300 + [
        random_text(seed, 15 + 5 * seed) for seed in range(60)
    ]
    assert all(
        row.kept
        for row in get_quality_results(
            make_corpus(spark, make_documents(texts))
        ).values()
    )


def test_preserves_extra_columns_on_edge_case_rows(odd_corpus):
    extra_values = ("mine",) * len(CONFLICTING_COLUMNS)
    expected = [
        row + extra_values
        for row in EDGE_CASE_DOCUMENTS
        if len(WORD.findall(row[1] or "")) >= 10
    ]
    assert collect_sorted_rows(drop_low_quality_documents(odd_corpus)) == sort_rows(
        expected
    )
    result = get_quality_results(odd_corpus)[0]
    assert (result.kept, result.n_words, result.group, result.model) == (
        True,
        20,
        "mine",
        "mine",
    )


def test_empty_corpus_returns_no_documents(empty_corpus):
    assert drop_low_quality_documents(empty_corpus).isEmpty()


def test_quality_verdicts_match_sample_labels(spark, sample_feeds):
    verdicts_df = quality_verdicts(spark, sample_feeds).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, sample_feeds, "labels"), "doc_id")
    pass_rates_df = (
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_sorted_rows(
        pass_rates_df
    )
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate > 0.99
