"""Compute cost reports: resource usage, per-user attribution and idle time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import node_count, statement_failed
from telemetry_marts.functions.text import user_name
from telemetry_marts.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    from_epoch_ms,
    ms_to_unit,
    time_bucket_index,
    time_between,
)
from telemetry_marts.functions.values import (
    exact_sum,
    flag,
    null_to_zero,
    ratio,
    sum_columns,
)
from telemetry_marts.operators.intervals import (
    clip_to,
    concurrency_steps,
    merge_spans,
    split_by_day,
)
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed, read_lookback


def idle_running_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    idle_after: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Return running clusters idle for over ``idle_after``, with their owner and idle node hours.

    Clusters with no recorded activity are excluded.
    """
    settings = settings or Settings.default()
    inactive = (
        read_feed(spark, source, "raw_cluster_metadata")
        .groupBy("cluster_id")
        .agg(F.max("last_activity_time").alias("last_activity_time"))
        .filter(F.col("last_activity_time") < settings.as_of - idle_after)
    )
    running = read_feed(spark, source, "raw_clusters").filter("state = 'RUNNING'")
    idle_hours = time_between("last_activity_time", F.lit(settings.as_of), HOUR)
    return running.join(inactive, "cluster_id").select(
        "cluster_id",
        "creator_user_name",
        "autotermination_minutes",
        "last_activity_time",
        idle_hours.alias("idle_hours"),
        (idle_hours * node_count()).alias("idle_node_hours"),
    )


def cluster_node_hours_daily(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Aggregate cluster hours and node hours by day and node type over the lookback window."""
    settings = settings or Settings.default()
    lifetimes = _lifetimes(read_feed(spark, source, "raw_clusters"), settings)
    hours = time_between("start_time", "end_time", HOUR)
    return (
        split_by_day(lifetimes, settings.lookback_start, settings.as_of, "usage_date")
        .groupBy("usage_date", "node_type_id")
        .agg(
            F.count("*").alias("cluster_count"),
            F.sum(hours).alias("cluster_hours"),
            F.sum(hours * node_count()).alias("node_hours"),
        )
    )


def usage_by_user(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Aggregate node hours and query hours per user over the lookback window, for showback.

    Cluster usage is attributed to the cluster's creator. Unattributed usage is grouped under a
    null ``user_name``.
    """
    settings = settings or Settings.default()
    lifetimes = _lifetimes(read_feed(spark, source, "raw_clusters"), settings)
    clusters = clip_to(lifetimes, settings.lookback_start, settings.as_of).select(
        "cluster_id",
        user_name("creator_user_name").alias("user_name"),
        (time_between("start_time", "end_time", HOUR) * node_count()).alias(
            "node_hours"
        ),
    )
    statements = deduplicate_statements(
        read_lookback(spark, source, "raw_query_history", settings),
        user_name("user_email").alias("user_name"),
        F.expr("greatest(duration_ms, 0) AS duration_ms"),
        F.expr("greatest(data_scanned_bytes, 0) AS scanned_bytes"),
    )
    return (
        union_by_name([clusters, statements])
        .groupBy("user_name")
        .agg(
            F.count("cluster_id").alias("cluster_count"),
            *sum_columns("node_hours"),
            F.count("query_id").alias("query_count"),
            ms_to_unit(
                HOUR, null_to_zero(exact_sum("duration_ms")).cast("double")
            ).alias("query_hours"),
            *sum_columns("scanned_bytes"),
        )
    )


def _lifetimes(clusters: DataFrame, settings: Settings) -> DataFrame:
    """Add ``start_time`` and ``end_time`` timestamps to each cluster.

    With no recorded termination, ``end_time`` is ``as_of`` for running clusters and null otherwise.
    """

    def to_timestamp_or_null(epoch_ms_column: str) -> Column:
        return F.when(F.col(epoch_ms_column) > 0, from_epoch_ms(epoch_ms_column))

    end_time = F.coalesce(
        to_timestamp_or_null("terminated_time"),
        F.when(F.col("state") == "RUNNING", settings.as_of),
    )
    return clusters.withColumns(
        {"start_time": to_timestamp_or_null("start_time"), "end_time": end_time}
    )


def warehouse_idle_time(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    statement_timeout: timedelta = timedelta(days=2),
) -> DataFrame:
    """Compute idle hours and cold starts per warehouse, for tuning auto-stop.

    A warehouse is assumed to be up from a statement's start until ``auto_stop_mins`` after its last
    activity. With auto-stop disabled, it is up for the entire lookback window. If the setting is
    null, idle hours and cold starts are also null.

    A statement with no end time and no error is treated as still running, unless it started more
    than ``statement_timeout`` ago. Other statements with no end time add no busy time and are
    counted in ``queries_without_end``.
    """
    settings = settings or Settings.default()
    lookback_start = settings.lookback_start
    as_of = settings.as_of
    warehouses = read_feed(spark, source, "raw_warehouses").selectExpr(
        "id AS warehouse_id", "name", "auto_stop_mins"
    )
    is_running = ~statement_failed() & (
        F.col("start_time") >= as_of - statement_timeout
    )
    end_time = F.coalesce("end_time", F.when(is_running, as_of))
    statements = read_feed(spark, source, "raw_query_history").withColumn(
        "end_time", end_time
    )
    missing_end = read_lookback(spark, source, "raw_query_history", settings).filter(
        end_time.isNull()
    )
    missing_end_counts = missing_end.groupBy("warehouse_id").agg(
        F.count_distinct("query_id").alias("endless")
    )

    stop_mins = F.col("auto_stop_mins")
    up_hours = F.when(stop_mins > 0, F.col("up_hours")).when(
        stop_mins <= 0, (as_of - lookback_start) / HOUR
    )
    idle_hours = up_hours - F.col("busy_hours")
    return (
        warehouses.join(_busy_time(statements, settings), "warehouse_id", "left")
        .join(_running_time(statements, warehouses, settings), "warehouse_id", "left")
        .join(missing_end_counts, "warehouse_id", "left")
        .fillna(0, ["busy_hours", "up_hours", "cold_starts", "endless"])
        .select(
            *warehouses.columns,
            F.when(stop_mins.isNotNull(), F.col("cold_starts")).alias("cold_starts"),
            "busy_hours",
            idle_hours.alias("idle_hours"),
            ratio(idle_hours, up_hours).alias("idle_share"),
            F.col("endless").alias("queries_without_end"),
        )
    )


def _busy_time(statements: DataFrame, settings: Settings) -> DataFrame:
    """Compute the hours in which each warehouse had at least one active statement.

    The total is the sum of the busy intervals' end times minus the sum of their start times.
    """
    lookback_start = settings.lookback_start
    steps = concurrency_steps(
        clip_to(statements, lookback_start, settings.as_of), ["warehouse_id"]
    )
    sign = flag(F.col("active") == 0) - flag(F.col("active_before") == 0)
    busy_micros = F.sum(
        (F.unix_micros("instant") - F.unix_micros(F.lit(lookback_start))) * sign
    )
    return steps.groupBy("warehouse_id").agg(
        (busy_micros / (HOUR / MICROSECOND)).alias("busy_hours")
    )


def _running_time(
    statements: DataFrame, warehouses: DataFrame, settings: Settings
) -> DataFrame:
    """Compute uptime hours and cold starts for warehouses with auto-stop enabled.

    Auto-stop takes at least a minute, so statements are pre-aggregated into one span per minute.
    Spans are merged before clipping to the lookback window, so that the window boundary is not
    counted as a cold start.
    """
    lookback_start = settings.lookback_start
    lookback = settings.as_of - settings.lookback_start
    stops_at = (
        F.col("last_end")
        + F.least("auto_stop_mins", F.lit(lookback // MINUTE)) * MINUTE
    )
    spans = (
        clip_to(statements, lookback_start - lookback, settings.as_of)
        .groupBy(
            "warehouse_id", time_bucket_index("start_time", MINUTE).alias("minute")
        )
        .agg(
            F.min("start_time").alias("first_time"), F.max("end_time").alias("last_end")
        )
        .join(warehouses.filter("auto_stop_mins > 0"), "warehouse_id")
        .withColumn("last_time", F.least(stops_at, F.lit(settings.as_of)))
        .filter(F.col("last_time") >= lookback_start)
    )
    hours = time_between(
        F.greatest("first_time", F.lit(lookback_start)), "last_time", HOUR
    )
    is_cold_start = F.col("first_time") >= lookback_start
    return (
        merge_spans(spans, ["warehouse_id"], gap=timedelta(0))
        .groupBy("warehouse_id")
        .agg(
            F.count_if(is_cold_start).alias("cold_starts"),
            F.sum(hours).alias("up_hours"),
        )
    )
