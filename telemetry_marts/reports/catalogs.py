"""Catalog reports on data product usage and the storage consumed by stale tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import (
    is_base_table,
    is_slow,
    is_stale,
    statement_failed,
)
from telemetry_marts.functions.text import inventory_table_name, tables_read, user_name
from telemetry_marts.functions.values import null_to_zero, ratio, sum_columns
from telemetry_marts.layers.gold import data_product_metrics
from telemetry_marts.operators.grouping import with_subtotals
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed, read_recent


def table_usage_from_queries(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each base table's staleness status and the count of successful queries that read it.

    The inventory's access times can lag, so check ``stale_but_read`` before dropping a table.
    """
    settings = settings or Settings.default()
    history_df = read_feed(spark, source, "raw_query_history").filter(
        "start_time IS NOT NULL"
    )
    table_reads_df = deduplicate_statements(
        history_df.filter(~statement_failed()),
        "start_time",
        F.explode(tables_read(F.lower("query_text"))).alias("full_name"),
    )
    usage_df = table_reads_df.groupBy("full_name").agg(
        F.count("*").alias("reading_queries"), F.max("start_time").alias("last_read_at")
    )
    stale = is_stale("last_access_time", settings)
    recently_read = F.coalesce(
        F.col("last_read_at") >= settings.stale_before, F.lit(False)
    )
    return (
        _base_tables(spark, source)
        .withColumn("full_name", inventory_table_name())
        .join(usage_df, "full_name", "left")
        .select(
            "catalog_name",
            "schema_name",
            "table_name",
            null_to_zero("reading_queries").alias("reading_queries"),
            "last_read_at",
            F.when(stale, "stale").otherwise("active").alias("access_status"),
            (stale & recently_read).alias("stale_but_read"),
        )
    )


def stale_storage_rollup(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return stale table storage in bytes per schema, with catalog subtotals and a grand total.

    ``grouped_by`` identifies each row's aggregation level. Tables of unknown size count as empty.
    """
    settings = settings or Settings.default()
    stale = is_stale("last_access_time", settings)
    group_cols = ("catalog_name", "schema_name")
    schema_totals_df = (
        _base_tables(spark, source)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("table_count"),
            F.count_if(stale).alias("stale_table_count"),
            F.sum("table_size_bytes").alias("total_bytes"),
            F.sum(F.when(stale, F.col("table_size_bytes"))).alias("stale_bytes"),
        )
    )
    rollup_df = with_subtotals(
        schema_totals_df, {"schema": group_cols, "catalog": group_cols[:1], "all": ()}
    )
    return rollup_df.withColumn("stale_byte_share", ratio("stale_bytes", "total_bytes"))


def catalog_health_scorecard(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return stale table, query, failure and user counts and the slow-query ratio per catalog.

    Query metrics cover the lookback window. A catalog present in only one of the two feeds is
    still included, with zeros for the other feed's counts.
    """
    settings = settings or Settings.default()
    history_df = read_recent(spark, source, "raw_query_history", settings)
    statements_df = deduplicate_statements(
        history_df,
        "catalog_name",
        user_name("user_email").alias("user_name"),
        is_slow(settings).alias("slow"),
        statement_failed().alias("failed"),
    )
    query_metrics_df = statements_df.groupBy("catalog_name").agg(
        F.count("*").alias("query_count"),
        F.count_if("failed").alias("failed_queries"),
        F.count_if("slow").alias("slow_queries"),
        F.count_distinct("user_name").alias("user_count"),
    )
    return (
        union_by_name(
            [
                data_product_metrics(_base_tables(spark, source), settings),
                query_metrics_df,
            ]
        )
        .groupBy("catalog_name")
        .agg(
            *sum_columns("table_count", "stale_table_count"),
            *sum_columns("query_count", "failed_queries", "user_count"),
            ratio(F.sum("slow_queries"), F.sum("query_count")).alias(
                "slow_query_share"
            ),
        )
    )


def _base_tables(spark: SparkSession, source: Source) -> DataFrame:
    return read_feed(spark, source, "raw_tables").filter(is_base_table())
