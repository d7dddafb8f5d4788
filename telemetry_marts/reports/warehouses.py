"""Reports on SQL warehouse load and slow queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import is_slow, statement_failed
from telemetry_marts.functions.text import query_shape
from telemetry_marts.functions.times import utc_midnight
from telemetry_marts.functions.values import ColumnOrName, flag, sum_columns
from telemetry_marts.operators.intervals import concurrency_steps, split_by_day
from telemetry_marts.operators.quantiles import percentile_rank, values_at_ranks
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed, read_recent


def warehouse_query_performance(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compute the query dashboard metrics per warehouse, with exact percentiles.

    Unlike the dashboard, this report deduplicates statements. Unused warehouses have zero counts,
    and deleted warehouses have a null name.
    """
    settings = settings or Settings.default()
    history = read_recent(spark, source, "raw_query_history", settings)
    statements = deduplicate_statements(
        history, "warehouse_id", "duration_ms", statement_failed().alias("failed")
    )
    query_metrics = statements.groupBy("warehouse_id").agg(
        F.count("*").alias("query_count"),
        F.count_if(is_slow(settings)).alias("slow_query_count"),
        F.count_if("failed").alias("failed_queries"),
        F.avg("duration_ms").alias("avg_query_ms"),
    )
    ranks = {"p50_ms": percentile_rank(50), "p95_ms": percentile_rank(95)}
    percentiles = values_at_ranks(statements, ["warehouse_id"], "duration_ms", ranks)
    warehouses = read_feed(spark, source, "raw_warehouses").withColumnRenamed(
        "id", "warehouse_id"
    )

    # Union and aggregate: equivalent to a null-safe, three-way full outer join on warehouse_id.
    return (
        union_by_name([warehouses, query_metrics, percentiles])
        .groupBy("warehouse_id")
        .agg(
            *(F.max(name).alias(name) for name in ("name", "cluster_size")),
            *sum_columns("query_count", "slow_query_count", "failed_queries"),
            *(F.max(name).alias(name) for name in ("avg_query_ms", *ranks)),
        )
    )


def warehouse_peak_concurrency(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compute peak concurrency, its timestamp and total busy time per warehouse and day.

    A statement is active over ``[start_time, end_time)`` and counts toward every day it overlaps
    in the lookback window. Unfinished statements are excluded.
    """
    settings = settings or Settings.default()
    history = read_feed(spark, source, "raw_query_history").filter(
        "warehouse_id IS NOT NULL"
    )
    statements = deduplicate_statements(
        history, "warehouse_id", "start_time", "end_time"
    )
    intervals = split_by_day(
        statements, settings.lookback_start, settings.as_of, "usage_date"
    )
    keys = ["warehouse_id", "usage_date"]

    # Busy time is the sum of the busy periods' end times minus the sum of their start times.
    micros_into_day = F.unix_micros("instant") - F.unix_micros(
        utc_midnight("usage_date")
    )
    boundary_sign = flag(F.col("active") == 0) - flag(F.col("active_before") == 0)
    return (
        concurrency_steps(intervals, keys)
        .groupBy(*keys)
        .agg(
            F.sum("started").alias("active_queries"),
            F.max("active").alias("peak_concurrency"),
            F.expr("min(struct(-active, instant)).instant AS peak_at"),
            (F.sum(micros_into_day * boundary_sign) / 1e6).alias("busy_seconds"),
        )
    )


def slowest_queries_per_warehouse(
    spark: SparkSession, source: Source, settings: Settings | None = None, top: int = 10
) -> DataFrame:
    """Return each warehouse's top slow queries in the lookback window, with full query text."""
    settings = settings or Settings.default()
    detail_columns = ("duration_ms", "start_time", "user_email", "query_text")
    slow_df = read_recent(spark, source, "raw_query_history", settings).filter(
        is_slow(settings)
    )
    # Duplicates share a dense rank, so each task can apply the top-N limit before the shuffle.
    rank_window = Window.partitionBy("warehouse_id").orderBy(
        F.desc("duration_ms"), "query_id"
    )
    ranked_df = slow_df.withColumn("slow_rank", F.dense_rank().over(rank_window))
    slowest_df = ranked_df.filter(F.col("slow_rank") <= top)
    return slowest_df.select(
        "warehouse_id", "slow_rank", "query_id", *detail_columns
    ).distinct()


def query_shape_costs(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Sum duration and bytes scanned per query shape, ignoring literals, case and whitespace."""
    settings = settings or Settings.default()
    return aggregate_by_query_shape(
        read_feed(spark, source, "raw_query_history"),
        ["duration_ms", "data_scanned_bytes"],
        F.count("query_id").alias("query_count"),
        F.count_if(is_slow(settings)).alias("slow_query_count"),
        F.sum("duration_ms").alias("total_ms"),
        F.sum("data_scanned_bytes").alias("scanned_bytes"),
        F.min("query_id").alias("example_query_id"),
    )


def aggregate_by_query_shape(
    history: DataFrame, measures: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Deduplicate statements and aggregate their ``query_id`` and ``measures`` by ``shape``.

    Statements are shuffled with a hash of their shape. The shape text goes in a separate row that
    each task emits once per shape. ``query_id`` and the measures are null in that row, so
    ``aggregates`` must ignore nulls.
    """
    normalized_df = history.filter("query_text IS NOT NULL").select(
        query_shape("query_text").alias("shape"),
        F.struct("query_id", *measures).alias("statement"),
    )
    stacked_df = normalized_df.withColumn(
        "digest", F.unhex(F.sha2("shape", 256))
    ).selectExpr("digest", "stack(2, statement, NULL, NULL, shape) AS (measured, text)")
    deduplicated_df = stacked_df.select("digest", "text", "measured.*").distinct()
    return (
        deduplicated_df.groupBy("digest")
        .agg(F.max("text").alias("shape"), *aggregates)
        .drop("digest")
    )
