"""Corpus token counts and the number of tokens retained at each context limit.

The corpus is tokenized once to build an exact histogram of document lengths. ``n`` distinct lengths
require at least ``n * (n - 1) / 2`` tokens, so the histogram stays small even for very large
corpora. All downstream statistics are derived from its suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import materialize
from telemetry_marts.llm.columns import text_or_empty
from telemetry_marts.llm.tokenizing import Vocabulary
from telemetry_marts.llm.workers import Batches, map_batches, slice_text_batches
from telemetry_marts.operators.ordered import running_totals

LENGTHS_PER_BUCKET = 64


def compute_length_histogram(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the ``documents`` for each distinct tokenized ``length``.

    Null and empty texts have length 0, or 1 with an end id. Duplicate rows are counted separately.
    Only the ``text`` column is read, and an empty corpus returns no rows.

    Returns:
        One row per length, with the suffix sums ``documents_from`` and ``tokens_from`` (this length
        and above), ``total_documents``, ``total_tokens``, ``quantile`` (the fraction of documents at
        or below this length), and ``truncated_tokens`` (tokens left after truncating to this length).
    """

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch({"length": vocabulary.encode(batch["text"]).lengths})

    lengths_df = map_batches(
        documents.select(text_or_empty().alias("text")), count_tokens, "length long"
    )
    counts_df = materialize(
        lengths_df.groupBy("length").agg(F.count("*").alias("documents"))
    )
    keyed_df = counts_df.selectExpr(
        "*", "length * documents AS tokens", "-length AS place"
    )
    bucket = F.floor(F.col("place") / LENGTHS_PER_BUCKET)
    return running_totals(
        keyed_df, [], "place", bucket, ["documents", "tokens"]
    ).selectExpr(
        "length",
        "documents",
        "documents_before + documents AS documents_from",
        "tokens_before + tokens AS tokens_from",
        "documents_in_all AS total_documents",
        "tokens_in_all AS total_tokens",
        "(documents_in_all - documents_before) / documents_in_all AS quantile",
        "tokens_in_all - tokens_before + length * documents_before AS truncated_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the minimum ``length`` covering that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise UsageError(f"Shares lie between 0 and 1, got {list(probabilities)}")
    decimal_probs = F.array(*(F.lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(13,12)>"
    )
    exploded_df = histogram.withColumn("share", F.explode(decimal_probs))
    candidates_df = exploded_df.filter(
        "total_documents - documents_from + documents >= share * total_documents"
    )
    return candidates_df.groupBy(F.expr("double(share) AS share")).agg(
        F.min("length").alias("length")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""
    distinct_limits = F.lit(sorted(set(limits))).cast("array<long>")
    totals_df = (
        histogram.withColumn("context_limit", F.explode(distinct_limits))
        .groupBy("context_limit", "total_tokens")
        .agg(
            F.expr(
                "max(if(length > context_limit, documents_from, 0)) AS documents_cut"
            ),
            F.expr("max(if(length > context_limit, tokens_from, 0)) AS their_tokens"),
        )
        .withColumn(
            "tokens_lost", F.expr("their_tokens - context_limit * documents_cut")
        )
    )
    return totals_df.selectExpr(
        "context_limit",
        "documents_cut",
        "total_tokens - tokens_lost AS tokens_kept",
        "tokens_lost",
    )
