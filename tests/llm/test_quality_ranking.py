"""Test the quality ranker on preferences sampled from a known model and on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetry_marts.llm.quality_ranking import classify_quality, fit_weights
from telemetry_marts.llm.queries import quality_scores, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
    random_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def marked(spark):
    """Build a corpus where every fourth text ends in synthetic spam, the only low-quality signal."""
    suffixes = (" buy cheap pills now", "", "", "")
    return make_corpus(
        spark,
        make_documents(
            random_text(n, 40 + n % 30) + suffixes[n % 4] for n in range(400)
        ),
    )


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(500, 3))
    left, right = rng.integers(500, size=(2, 40_000))
    left_wins = (
        rng.logistic(size=40_000) < (features[left] - features[right]) @ true_weights
    )
    weights = fit_weights(
        features,
        np.where(left_wins, left, right),
        np.where(left_wins, right, left),
        1e-6,
    )
    assert weights == pytest.approx(true_weights, abs=0.06)


def test_learns_word_features_from_bounded_sample(spark, marked):
    labels_df = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    scored_df = classify_quality(marked, labels_df, sample_per_label=40).filter(
        "doc_id >= 200"
    )
    assert scored_df.filter("predicted = int(doc_id % 4 > 0)").count() >= 196


def test_rejects_requested_fraction_of_corpus(spark, marked):
    scored_df = classify_quality(
        marked, make_labels_df(spark, [(0, 0), (1, 1)]), reject_share=0.6
    )
    assert scored_df.filter("predicted = 0").count() == pytest.approx(240, abs=1)


def test_predicts_held_out_labels_without_leakage(spark, sample_feeds, tmp_path):
    labels_df = read_table(spark, sample_feeds, "labels")
    scored_df = quality_scores(spark, sample_feeds)
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97

    flipped_df = labels_df.join(scored_df, "doc_id").withColumn(
        "quality", F.expr("quality ^ int(held_out)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = (
        read_table(spark, sample_feeds).select("doc_id", "text").repartition(5)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)


def test_scores_all_edge_case_rows_and_ignores_invalid_labels(
    spark, odd_corpus, large_cluster
):
    valid_labels = [(0, 1), (0, 1), (1, 1), (108, 1), (109, 1), (100, 0), (106, 0)]
    invalid_labels = [(None, 0), (2, None), (4, 0), (4, 1), (999, 0)]
    rows = collect_sorted_rows(
        classify_quality(
            odd_corpus, make_labels_df(spark, valid_labels + invalid_labels)
        )
    )
    assert rows == collect_sorted_rows(
        classify_quality(odd_corpus, make_labels_df(spark, valid_labels))
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in rows
    )
    scores = {doc_id: score for doc_id, score, _ in rows}
    assert scores[100] == scores[101] < 0.7 < scores[3] == scores[-7]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(0, 0)]])
def test_all_rows_pass_with_equal_scores_when_a_class_is_missing(spark, marked, labels):
    scored_df = classify_quality(marked, make_labels_df(spark, labels))
    assert collect_sorted_rows(scored_df.groupBy("score", "predicted").count()) == [
        (0.7, 1, 400)
    ]


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert classify_quality(
        empty_corpus, make_labels_df(spark, [(0, 0), (1, 1)])
    ).isEmpty()
