"""Approximate metrics from fixed-size, mergeable sketches that avoid shuffling raw rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import in_category
from telemetry_marts.functions.text import user_name
from telemetry_marts.functions.times import utc_day
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import with_log_properties
from telemetry_marts.sources.feeds import Source, read_feed, read_recent

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and far less at low cardinality.
USER_SKETCH_BITS = 14

# The count error per source is at most about 3 / SOURCES_TRACKED of its category's event count.
SOURCES_TRACKED = 10_000

# Merge sketches in two stages. With only two categories, one task would otherwise merge them all.
MERGE_GROUPS = 256


def approx_query_latency_percentiles(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per warehouse and statement type.

    Percentiles expose tail latency that a mean would hide.
    """
    settings = settings or Settings.default()
    history = read_recent(spark, source, "raw_query_history", settings)
    percentiles = F.percentile_approx(
        "duration_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return (
        history.filter("duration_ms IS NOT NULL")
        .groupBy("warehouse_id", "statement_type")
        .agg(
            F.count("*").alias("query_count"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p95_ms"),
            percentiles[2].alias("p99_ms"),
        )
    )


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily and rolling seven-day distinct users per catalog.

    The seven-day estimate unions the daily sketches, so query history is scanned only once.
    """
    daily = (
        read_feed(spark, source, "raw_query_history")
        .withColumn("user_name", user_name("user_email"))
        .filter("start_time IS NOT NULL AND user_name IS NOT NULL")
        .groupBy("catalog_name", utc_day("start_time").alias("usage_date"))
        .agg(
            F.count("*").alias("query_rows"),
            F.hll_sketch_agg("user_name", USER_SKETCH_BITS).alias("users"),
        )
    )
    window_7d = (
        Window.partitionBy("catalog_name")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "users_1d": F.hll_sketch_estimate("users"),
            "users_7d": F.hll_sketch_estimate(F.hll_union_agg("users").over(window_7d)),
        }
    ).drop("users")


def approx_noisy_log_sources(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    share: float = 0.005,
) -> DataFrame:
    """Find clusters and storage accounts whose log volume skews platform-wide rates.

    Every source with at least ``share`` of its category's events is reported. To allow for sketch
    error, sources with as little as 90% of that share may also be included.
    """
    settings = settings or Settings.default()
    share_threshold = 0.9 * share
    top_k = math.ceil(1 / share_threshold)
    max_items_tracked = max(SOURCES_TRACKED, 40 * top_k)
    log = read_recent(spark, source, "raw_diagnostics", settings)
    events = with_log_properties(
        log.filter(in_category("Clusters") | in_category("Storage")),
        "cluster_id",
        "storage_account",
    ).withColumn(
        "source_name", F.expr("if(category = 'Clusters', cluster_id, storage_account)")
    )
    return (
        events.groupBy("category", F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(source_name, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("category_events"),
        )
        .groupBy("category")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("category_events").alias("category_events"),
        )
        .withColumn("busiest", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr(
            "category",
            "inline(busiest) AS (source_name, estimated_events)",
            "category_events",
        )
        .filter(F.col("estimated_events") >= F.col("category_events") * share_threshold)
    )
