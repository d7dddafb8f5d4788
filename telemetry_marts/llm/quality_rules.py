"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules remove documents that are too short or too repetitive to evaluate. Every other
document becomes a vector of transformed statistics, and is rejected if its Mahalanobis distance
from a robust estimate for its language and source is too large. No per-source threshold tuning is
needed, and outliers cannot shift the thresholds unless they make up half of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize, unique_column_name
from telemetry_marts.llm.columns import document_key
from telemetry_marts.llm.lookups import exclude_keys
from telemetry_marts.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from telemetry_marts.llm.text_statistics import with_text_statistics
from telemetry_marts.operators.joins import lookup_join

BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Each feature with its standard deviation floor: the variation tolerated even in a source that has
# none. The arcsine square root transform stabilises the variance of proportions.
FEATURE_FLOORS = {
    "ln(word_chars / n_words)": 0.15,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_doubled_words / n_words))": 0.1,
}


def evaluate_quality(
    statistics: DataFrame, confidence: float = 0.999, min_documents: int = 30
) -> DataFrame:
    """Add ``base_failed``, the squared Mahalanobis ``distance`` and a ``kept`` flag.

    Null and empty texts fail the base rules and have a null distance. A null language or source is
    treated as a distinct value. Duplicate rows are each counted and get the same result, and ids
    are not read. An empty input returns no rows.

    Args:
        statistics: ``lang``, ``source`` and the counts from ``with_text_statistics``. All columns
            are materialized to the scratch directory, so drop the text unless it is needed.
        confidence: Fraction of normally distributed documents that would be kept.
        min_documents: A source with fewer documents in a language falls back to the language-level
            model. If the language also has too few, only the base rules apply.
    """
    vector_col, group_col, model_col = (
        unique_column_name(statistics, name) for name in ("vector", "group", "model")
    )
    df = materialize(statistics).withColumn(
        "base_failed", F.expr(BASE_FAILURE_CONDITION)
    )
    features = F.array(*map(F.expr, FEATURE_FLOORS))
    df = df.withColumn(vector_col, F.when(~F.col("base_failed"), features))

    scopes = [_model_scope(whole_language=False), _model_scope(whole_language=True)]
    points = df.filter("NOT base_failed").select(
        F.col(vector_col).alias("vector"), F.explode(F.array(*scopes)).alias("group")
    )
    models = fit_mcd(points, list(FEATURE_FLOORS.values()), min_documents).select(
        F.col("group").alias(group_col),
        F.struct("centre", "precision").alias(model_col),
    )

    n_features = len(FEATURE_FLOORS)
    distance = squared_mahalanobis_distance(
        n_features, vector_col, f"{model_col}.centre", f"{model_col}.precision"
    )
    df = df.withColumn("distance", F.lit(None).cast("double"))
    for scope in scopes:
        df = lookup_join(
            df.withColumn(group_col, scope), models, [group_col], vector_col, "left"
        )
        df = df.withColumn("distance", F.coalesce("distance", distance)).drop(
            group_col, model_col
        )
    is_inlier = F.coalesce(
        F.col("distance") <= chi_square_quantile(confidence, n_features), F.lit(True)
    )
    return df.withColumn("kept", ~F.col("base_failed") & is_inlier).drop(vector_col)


def drop_low_quality_documents(
    documents: DataFrame, confidence: float = 0.999, min_documents: int = 30
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    key = document_key(F.col("lang"), F.isnull("lang"), F.col("source"))
    keyed = documents.select(key.alias("key"), "lang", "source", "text")
    evaluated = evaluate_quality(
        with_text_statistics(keyed).drop("text"), confidence, min_documents
    )
    return exclude_keys(documents, key, evaluated.filter("NOT kept"))


def _model_scope(whole_language: bool) -> Column:
    source = F.lit(None) if whole_language else F.col("source")
    return F.struct(
        F.lit(whole_language).alias("whole_language"),
        F.col("lang").cast("string").alias("lang"),
        source.cast("string").alias("source"),
    )
