"""Previews that apply a single transformation or storage step to a whole feed.

Use these to debug a dashboard metric: each shows the output of one step in isolation, with the
raw values alongside the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import (
    in_category,
    is_base_table,
    is_recent,
    is_slow,
    is_stale,
)
from telemetry_marts.functions.times import (
    HOUR,
    MINUTE,
    elapsed_ms,
    from_epoch_ms,
    ms_to_unit,
)
from telemetry_marts.functions.values import flag, array_as_json, ratio
from telemetry_marts.layers import bronze, silver
from telemetry_marts.layers.views import VIEW_TABLES, publish_views
from telemetry_marts.plans import summaries
from telemetry_marts.plans.refresh import Refresh
from telemetry_marts.plans.single_tables import build_scratch_marts
from telemetry_marts.plans.tables import TABLES, derive_table
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts
from telemetry_marts.sources.events import with_log_properties
from telemetry_marts.sources.feeds import Source, read_feed, read_recent


def filter_lookback(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the log rows within the lookback window."""
    settings = settings or Settings.default()
    return read_recent(spark, source, "raw_diagnostics", settings)


def filter_log_category(
    spark: SparkSession, source: Source, category: str = "Clusters"
) -> DataFrame:
    """Return the log rows that exactly match ``category``."""
    return read_feed(spark, source, "raw_diagnostics").filter(in_category(category))


def filter_base_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inventory rows for base tables, which count as data products."""
    return read_feed(spark, source, "raw_tables").filter(is_base_table())


def cluster_state_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cluster's state and derived startup flags."""
    clusters = silver.with_state_flags(read_feed(spark, source, "raw_clusters"))
    return clusters.select("cluster_id", "state", "startup_success", "startup_failure")


def cluster_age_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cluster's start time, termination time and age in hours."""
    clusters = silver.with_age(
        derive_table(spark, source, "clusters", Settings.default())
    )
    return clusters.select(
        "cluster_id", "start_time", "terminate_time", "cluster_age_hours"
    )


def monitor_conform(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the log rollup that is joined to the cluster list, including unknown clusters."""
    settings = settings or Settings.default()
    return silver.with_monitor_prefix(
        derive_table(spark, source, "monitor_clusters", settings)
    )


def job_runs_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's duration and failure flag, before any fan-out from joining definitions."""
    runs = silver.with_run_outcome(
        bronze.flatten_runs(read_feed(spark, source, "raw_job_runs"))
    )
    return runs.select(
        "run_id", "result_state", "duration_ms", "duration_minutes", "is_failed"
    )


def expr_epoch_to_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's start time as raw epoch milliseconds and as a timestamp."""
    runs = read_feed(spark, source, "raw_job_runs")
    return runs.select(
        "run_id", "start_time", from_epoch_ms("start_time").alias("started_at")
    )


def expr_run_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's raw start and end times and the derived duration."""
    runs = read_feed(spark, source, "raw_job_runs").select(
        "run_id", "start_time", "end_time"
    )
    return runs.withColumn("duration_ms", elapsed_ms("start_time", "end_time"))


def expr_duration_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's reported duration in minutes and hours."""
    runs = read_feed(spark, source, "raw_job_history").select("run_id", "duration_ms")
    units = {"duration_minutes": MINUTE, "duration_hours": HOUR}
    return runs.withColumns(
        {name: ms_to_unit(unit, "duration_ms") for name, unit in units.items()}
    )


def expr_nested_field(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's flattened state fields, which are null if the state is missing."""
    runs = bronze.flatten_runs(read_feed(spark, source, "raw_job_runs"))
    return runs.select("run_id", "result_state", "life_cycle_state", "state_message")


def expr_nested_to_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each DLT pipeline's latest updates as the JSON string stored in bronze."""
    pipelines = read_feed(spark, source, "raw_dlt_definitions")
    return pipelines.select(
        "pipeline_id", array_as_json("latest_updates").alias("latest_updates")
    )


def expr_json_property(spark: SparkSession, source: Source) -> DataFrame:
    """Return each log payload with the cluster ID and storage account extracted from it."""
    logs = read_feed(spark, source, "raw_diagnostics")
    payloads = logs.selectExpr("properties_s", "properties_s AS payload")
    return with_log_properties(payloads, "cluster_id", "storage_account")


def expr_ingestion_stamp(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each cluster with the ingestion timestamp added by a refresh."""
    settings = settings or Settings.default()
    return bronze.stamped(
        read_feed(spark, source, "raw_clusters").select("cluster_id"), settings
    )


def expr_days_ago(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compare each table's last access time with the lookback and staleness cutoffs."""
    settings = settings or Settings.default()
    return read_feed(spark, source, "raw_tables").select(
        "catalog_name",
        "schema_name",
        "table_name",
        "last_access_time",
        is_recent("last_access_time", settings).alias("is_recent"),
        is_stale("last_access_time", settings).alias("is_stale"),
    )


def expr_indicator(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each query's duration and slow-query flag, which is 0 for a null duration."""
    settings = settings or Settings.default()
    queries = read_feed(spark, source, "raw_query_history").select(
        "query_id", "duration_ms"
    )
    return queries.withColumn("is_slow_query", flag(is_slow(settings)))


def expr_safe_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Return each query's bytes scanned per row produced, or null if it produced no rows."""
    bytes_per_row = ratio("data_scanned_bytes", "rows_produced").alias("bytes_per_row")
    queries = read_feed(spark, source, "raw_query_history")
    return queries.select(
        "query_id", "data_scanned_bytes", "rows_produced", bytes_per_row
    )


def scan_layer_table(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    name: str = "table_accessibility",
) -> DataFrame:
    """Write a table and read it back using only the storage root, as a downstream job would."""
    settings = settings or Settings.default()
    marts = build_scratch_marts(spark, source, settings, name)
    reopened_marts = Marts(spark, str(marts.root), f"{marts.namespace}_reopened")
    return reopened_marts.read(TABLES[name].layer, name)


def sink_overwrite(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    name: str = "job_history",
) -> DataFrame:
    """Return a table after the current refresh overwrites the previous day's output."""
    settings = settings or Settings.default()
    marts = build_scratch_marts(spark, source, settings.days_earlier(1), name)
    Refresh(marts, settings).from_feeds(source, [TABLES[name]])
    return marts.read(TABLES[name].layer, name)


def sink_row_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    group: str = "api",
) -> DataFrame:
    """Return the number of rows written to each bronze table of a source group."""
    settings = settings or Settings.default()
    results = Refresh(Marts.scratch(spark), settings).bronze(source, [group])
    return summaries.write_report(spark, results)


def sink_layer_namespaces(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Load the table inventory through three new namespaces and return row counts per layer."""
    settings = settings or Settings.default()
    marts = build_scratch_marts(spark, source, settings, "table_metadata")
    for name in ("table_accessibility", "data_product_metrics"):
        Refresh(marts, settings).from_saved([TABLES[name]])
    return summaries.refresh_progress(marts).drop("attempt")


def sink_publish_views(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Publish the three views and return the row count of each."""
    settings = settings or Settings.default()
    marts = build_scratch_marts(spark, source, settings, *VIEW_TABLES.values())
    publish_views(marts, settings)
    return union_by_name(
        marts.read("silver", view).selectExpr(
            f"'{view}' AS view_name", "count(*) AS row_count"
        )
        for view in VIEW_TABLES
    )
