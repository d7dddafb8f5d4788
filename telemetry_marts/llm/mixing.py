"""Mix sources to target weights using Poisson resampling.

Underrepresented sources are upsampled with a rate above 1, and overrepresented sources are
downsampled with a rate below 1. Each document's copy count is drawn from a Poisson distribution
with that mean. Sampling is hash-based, so documents are independent and task retries are
deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import materialize, create_summary_df, unique_column_name
from telemetry_marts.llm.columns import (
    document_key,
    index_range,
    deterministic_uniform,
    text_or_empty,
)
from telemetry_marts.operators.joins import join_null_safe, lookup_join

Weights = Mapping[str | None, float]


def compute_sampling_rates(
    documents: DataFrame,
    weights: Weights | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and required sampling ``rate`` for each ``source``.

    Args:
        weights: Relative weights by source, with ``None`` as the key for null sources. Unlisted
            sources get 0. Shares of listed sources with no documents are redistributed.
        smoothing: Exponent applied to source sizes to derive weights when ``weights`` is omitted.
            1 keeps the original proportions and 0 weights all sources equally.
        epochs: The size of the mixture as a multiple of the corpus size.
        size: Document size used to measure shares, such as a token count. Defaults to UTF-8 bytes.
            Each document counts as at least 1, even if it is empty or its size is null.
    """
    if not all(
        math.isfinite(x) and x >= 0
        for x in (epochs, smoothing, *(weights or {}).values())
    ):
        raise UsageError(
            "Weights, smoothing and epochs must be finite and not negative"
        )
    doc_size = F.greatest(
        F.octet_length(text_or_empty()) if size is None else size, F.lit(1)
    )
    sources = documents.groupBy("source").agg(F.sum(doc_size).alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        weight_rows = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weights_df = create_summary_df(
            documents.sparkSession, weight_rows, "source string, weight double"
        )
        sources = join_null_safe(sources, weights_df, ["source"], "left").fillna(
            0, "weight"
        )

    sources = materialize(sources)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    if total_weight == 0:
        raise UsageError("No source of the corpus has a weight above 0")
    share = F.col("weight") / F.lit(total_weight)
    rate = share * epochs * F.lit(total_size) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Resample documents at their source's rate and return the copies in a global random order.

    Neither the copies nor their order depend on input partitioning. Null IDs, texts and sources
    are sampled like any other value. Rows with the same ID, text and source get the same copy
    count and sort keys. Sources without a rate are dropped, and an empty corpus produces no rows.

    Args:
        rates: One ``rate`` per ``source``, as returned by :func:`compute_sampling_rates`.
        numbered: Whether to add the zero-based ``copy`` index and the ``shuffle_key`` sort key.
    """
    temp_cols = [
        unique_column_name(documents, n)
        for n in ("group", "rate", "number", "place", "origin")
    ]
    join_key_col, rate_col, copy_col, hash_col, partition_col = temp_cols
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias(join_key_col)
    rate_lookup = rates.select(join_key, F.col("rate").alias(rate_col))
    with_rates = lookup_join(
        documents.select("*", join_key), rate_lookup, [join_key_col], spread_by="doc_id"
    )

    hashed = with_rates.withColumn(
        hash_col, F.xxhash64(F.lit(seed), document_key(), "source")
    )
    num_copies = poisson_quantile(F.col(rate_col), deterministic_uniform(hash_col))
    replicated = hashed.withColumn(copy_col, F.explode(index_range(num_copies)))
    # Including the partition ID lets the sort spread heavily duplicated rows across tasks.
    sort_keys = {
        hash_col: F.xxhash64(hash_col, copy_col),
        partition_col: F.spark_partition_id(),
    }
    mixture = replicated.withColumns(sort_keys).orderBy(*sort_keys)
    if numbered:
        mixture = mixture.withColumns(
            {"copy": F.col(copy_col), "shuffle_key": F.col(hash_col)}
        )
    return mixture.drop(*temp_cols)


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space, since the first ones underflow for a mean in the hundreds. The
    search stops where the remaining tail probability is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / (count + 1))).alias("log_term"),
            cdf.alias("total"),
            F.when(cdf <= probability, count + 1)
            .otherwise(acc["count"])
            .alias("count"),
        )

    counts = F.sequence(F.lit(0), (mean + 9 * F.sqrt(mean) + 12).cast("int"))
    log_term = -mean.cast("double")
    initial = F.struct(
        log_term.alias("log_term"), F.lit(0.0).alias("total"), F.lit(0).alias("count")
    )
    return F.aggregate(counts, initial, add_term, lambda acc: acc["count"])
