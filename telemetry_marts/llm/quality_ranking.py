"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's *strength* is linear in its text features, and the probability that one document is
preferred to another is the logistic function of their difference in strength. Pairwise comparisons
do not identify an intercept, so the decision threshold is a quantile of the strengths.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import materialize, create_summary_df
from telemetry_marts.llm.columns import select_id_and_text
from telemetry_marts.llm.text_features import FEATURE_COUNT, extract_text_features
from telemetry_marts.llm.workers import Batches, map_batches, slice_text_batches
from telemetry_marts.operators.joins import lookup_join

# Strengths are bounded, so rounding to this grid keeps quantile memory use low at any row count.
QUANTILE_GRID = 1024


@dataclass(frozen=True)
class Ranker:
    """A linear model of document strength, with one weight per text feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        pairs: DataFrame,
        max_pairs: int = 8000,
        l2_penalty: float = 1e-5,
    ) -> Ranker:
        """Minimise the logistic loss on the feature differences of preference pairs.

        Pairs with an unknown document id are skipped; if no pairs remain, all strengths are 0. If
        several texts share an id, the last in sort order is used.

        Args:
            pairs: The ``winner`` and ``loser`` document ids.
            max_pairs: Maximum number of training pairs, sampled by hash. Only their documents'
                features, 9 KB each, are collected to the driver.
        """
        id_pairs = pairs.select(
            F.col("winner").cast("long"), F.col("loser").cast("long")
        ).dropna()
        sample = (
            id_pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs).collect()
        )
        row_by_id, features = _collect_features(
            documents, {doc_id for pair in sample for doc_id in pair}
        )
        index_pairs = [
            (row_by_id[winner], row_by_id[loser])
            for winner, loser in sample
            if winner in row_by_id and loser in row_by_id
        ]
        if not index_pairs:
            return cls(np.zeros(FEATURE_COUNT))
        return cls(fit_weights(features, *np.transpose(index_pairs), l2_penalty))

    def strengths(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``strength``, which depends only on its text."""

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                # Unlike a matrix product, this sums every row in the same order.
                strengths = (extract_text_features(batch["text"]) * self.weights).sum(
                    axis=1
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "strength": strengths}
                )

        return map_batches(
            select_id_and_text(documents), score_batches, "doc_id long, strength double"
        )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    pass_mark: float = 0.7,
    reject_share: float | None = None,
    sample_per_label: int = 2000,
    pairs_per_document: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= pass_mark).

    Null and empty texts are scored too, identical texts get identical scores, and the threshold is
    inclusive. Labels that are null, conflicting or match no document are ignored. Training needs
    both classes; if either is missing, every row scores exactly ``pass_mark``. Only the id and text
    of each document are read, and an empty corpus returns no rows.

    Args:
        labels: ``doc_id`` and a ``label``; a document labelled 1 is preferred to one labelled 0.
        pass_mark: Score assigned to a document exactly at the threshold quantile.
        reject_share: Quantile of all documents to use as the threshold. By default, the threshold
            rejects as many labelled documents as have label 0.
        sample_per_label: Maximum number of training documents per label.
    """
    if not 0 < pass_mark < 1:
        raise UsageError(f"pass_mark must lie between 0 and 1, got {pass_mark}")
    consistent_labels = materialize(_get_consistent_labels(labels, documents))
    pairs = sample_preference_pairs(
        consistent_labels, sample_per_label, pairs_per_document
    )
    ranker = Ranker.fit(documents, pairs, sample_per_label * pairs_per_document)
    strengths = materialize(ranker.strengths(documents))

    reference = strengths
    if reject_share is None:
        reference = materialize(
            lookup_join(strengths, consistent_labels, ["doc_id"], spread_by="strength")
        )
        reject_share = reference.agg(F.avg(1 - F.col("label"))).first()[0] or 0.0
    odds_against = F.exp(strength_quantile(reference, reject_share) - F.col("strength"))
    score = pass_mark / (pass_mark + (1 - pass_mark) * odds_against)
    predicted = (score >= pass_mark).cast("int")
    return strengths.select(
        "doc_id", score.alias("score"), predicted.alias("predicted")
    )


def sample_preference_pairs(
    labels: DataFrame, sample_per_label: int, pairs_per_document: int
) -> DataFrame:
    """Sample documents of each label by hash and pair each with a few of the opposite label."""
    positives, negatives = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .take(sample_per_label)
        for label in (1, 0)
    )
    pairs = (
        {
            "winner": positives[i % len(positives)].doc_id,
            "loser": negatives[(i + shift) % len(negatives)].doc_id,
        }
        for shift in range(min(pairs_per_document, len(positives), len(negatives)))
        for i in range(max(len(positives), len(negatives)))
    )
    return create_summary_df(labels.sparkSession, pairs, "winner long, loser long")


def strength_quantile(strengths: DataFrame, fraction: float) -> float:
    """Return the strength midway between the lowest ``fraction`` of rows and the rest."""
    count = strengths.count()
    quantile = (round(fraction * count) - 0.5) / max(count - 1, 1)
    quantized = F.rint(F.col("strength") * QUANTILE_GRID) / QUANTILE_GRID
    return (
        strengths.agg(F.percentile(quantized, min(max(quantile, 0.0), 1.0))).first()[0]
        or 0.0
    )


def fit_weights(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularised Bradley-Terry weights to the row indices ``winners`` and ``losers``."""
    features = features.astype(float)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = features @ weights
        margins = strengths[winners] - strengths[losers]
        residuals = np.exp(-np.logaddexp(0, margins)) / len(margins)
        loser_sums, winner_sums = (
            np.bincount(indices, residuals, len(features))
            for indices in (losers, winners)
        )
        loss = np.logaddexp(0, -margins).mean() + l2_penalty / 2 * weights @ weights
        return loss, (loser_sums - winner_sums) @ features + l2_penalty * weights

    return _minimize_lbfgs(loss_and_gradient, np.zeros(features.shape[1]))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strongly convex objective using L-BFGS with backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(200):
        if np.abs(gradient).max() < 1e-6:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _get_consistent_labels(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one ``label`` for each document whose labels do not conflict."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy(doc_id)
        .agg(F.avg("label").alias("label"))
    )
    return mean_labels.filter("label IN (0, 1)").join(
        documents.select(doc_id).distinct(), "doc_id"
    )


def _collect_features(
    documents: DataFrame, doc_ids: set[int]
) -> tuple[dict[int, int], np.ndarray]:
    """Return the row index of each matched id and the feature matrix, for a bounded set of ids."""

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            vectors = [row.tobytes() for row in extract_text_features(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": vectors})

    requested_ids = create_summary_df(
        documents.sparkSession,
        ({"doc_id": doc_id} for doc_id in doc_ids),
        "doc_id long",
    )
    texts = select_id_and_text(documents).join(
        F.broadcast(requested_ids), "doc_id", "left_semi"
    )
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    feature_rows = sorted(
        map_batches(texts, extract_features, "doc_id long, features binary").collect()
    )
    matrix = np.frombuffer(b"".join(row.features for row in feature_rows), np.float32)
    return {row.doc_id: i for i, row in enumerate(feature_rows)}, matrix.reshape(
        -1, FEATURE_COUNT
    )
