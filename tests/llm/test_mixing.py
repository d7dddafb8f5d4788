"""Tests for Poisson sampling, source proportions and the shuffle order of the mixture."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from telemetry_marts import UsageError
from telemetry_marts.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
)


@pytest.fixture(scope="module")
def uneven(spark):
    sizes = {"web": 6400, "books": 1600, None: 400}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_corpus(
        spark, [(n, "ten bytes.", "en", source) for n, source in enumerate(sources)]
    )


def reference_quantile(mean, probability):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_matches_reference(spark):
    cases = list(
        product([0.0, 0.01, 1.0, 4.5, 2000.0], [1e-9, 0.3, 0.5, 0.99, 1 - 1e-7])
    )
    actual = spark.createDataFrame(cases, "mean double, chance double").withColumn(
        "count", poisson_quantile(F.col("mean"), F.col("chance"))
    )
    assert actual.collect() == [
        (mean, p, mean and reference_quantile(mean, p)) for mean, p in cases
    ]


def test_default_weights_are_proportional_to_sqrt_of_source_size(uneven):
    assert collect_sorted_rows(compute_sampling_rates(uneven)) == [
        (None, 4000, pytest.approx(1 / 7), pytest.approx(3)),
        ("books", 16000, pytest.approx(2 / 7), pytest.approx(1.5)),
        ("web", 64000, pytest.approx(4 / 7), pytest.approx(0.75)),
    ]


def test_mixture_has_target_weights_and_poisson_counts(uneven, large_cluster):
    rates = compute_sampling_rates(uneven, {"books": 3, None: 1, "absent": 9}, epochs=2)
    mixture = mix_sources(uneven, rates).collect()
    assert Counter(row.source for row in mixture) == {
        "books": pytest.approx(12_600, rel=0.04),
        None: pytest.approx(4200, rel=0.06),
    }
    copies = Counter(row.doc_id for row in mixture if row.source == "books")
    assert sum((n - 7.875) ** 2 for n in copies.values()) / 1600 == pytest.approx(
        7.875, rel=0.15
    )
    assert all(
        row["copy"] < copies[row.doc_id] for row in mixture if row.source == "books"
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(uneven):
    def collect_shuffle_order(documents, seed):
        mixture = mix_sources(documents, compute_sampling_rates(documents), seed)
        return mixture.select("shuffle_key", "doc_id", "source").collect()

    baseline = collect_shuffle_order(uneven, seed=1)
    assert (
        baseline
        == collect_shuffle_order(uneven.repartition(7), seed=1)
        != collect_shuffle_order(uneven, seed=2)
    )
    assert [row.shuffle_key for row in baseline] == sorted(
        {row.shuffle_key for row in baseline}
    )
    assert len({row.source for row in baseline[:50]}) == 3


def test_upsampling_preserves_edge_case_rows_and_extra_columns(odd_corpus):
    rates = compute_sampling_rates(odd_corpus, smoothing=1, epochs=20)
    mixture = mix_sources(odd_corpus, rates, numbered=False)
    assert mixture.columns == odd_corpus.columns
    extra_values = ("mine",) * len(CONFLICTING_COLUMNS)
    assert set(collect_sorted_rows(mixture.distinct())) == {
        row + extra_values for row in EDGE_CASE_DOCUMENTS
    }
    assert mixture.filter("doc_id = 109").count() % 3 == 0
    assert dict(mix_sources(odd_corpus, rates).dtypes)["copy"] == "int"


def test_empty_corpus_produces_empty_mixture(empty_corpus):
    assert mix_sources(empty_corpus, compute_sampling_rates(empty_corpus)).isEmpty()


@pytest.mark.parametrize("weights", [{"web": -1}, {"absent": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(UsageError):
        compute_sampling_rates(make_corpus(spark, make_documents(["text"])), weights)
