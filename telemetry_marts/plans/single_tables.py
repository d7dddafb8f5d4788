"""Build a single table, view or dashboard tab in isolation, using scratch marts.

As in a full refresh, each table is built from persisted upstream tables, written and read back.
Only its direct inputs are materialized; anything further upstream stays part of their query plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_marts.layers import dashboards
from telemetry_marts.layers.views import VIEW_TABLES, publish_views
from telemetry_marts.plans.refresh import Refresh
from telemetry_marts.plans.tables import BRONZE, TABLES
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts
from telemetry_marts.sources.feeds import Source


def build_scratch_marts(
    spark: SparkSession, source: Source, settings: Settings, *names: str
) -> Marts:
    """Create scratch marts containing only the named tables, built directly from the feeds."""
    marts = Marts.scratch(spark)
    Refresh(marts, settings).from_feeds(source, [TABLES[name] for name in names])
    return marts


def build_scratch_marts_with_upstream(
    spark: SparkSession, source: Source, settings: Settings, name: str
) -> Marts:
    """Create scratch marts containing the named table and its direct upstream tables."""
    table = TABLES[name]
    if table in BRONZE:
        return build_scratch_marts(spark, source, settings, name)
    marts = build_scratch_marts(spark, source, settings, *table.inputs)
    Refresh(marts, settings).from_saved([table])
    return marts


def build_table(
    spark: SparkSession, source: Source, settings: Settings | None, name: str
) -> DataFrame:
    """Materialize any of the 22 tables by name and read it back."""
    settings = settings or Settings.default()
    return build_scratch_marts_with_upstream(spark, source, settings, name).read(
        TABLES[name].layer, name
    )


def build_view(
    spark: SparkSession, source: Source, settings: Settings | None, name: str
) -> DataFrame:
    """Materialize a view's underlying silver table, then publish and read the view."""
    settings = settings or Settings.default()
    marts = build_scratch_marts(spark, source, settings, VIEW_TABLES[name])
    publish_views(marts, settings, [name])
    return marts.read("silver", name)


def bronze_clusters(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the cluster listing with time columns converted to timestamps."""
    return build_table(spark, source, settings, "clusters")


def bronze_job_runs(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return job runs with their flattened state and duration."""
    return build_table(spark, source, settings, "job_runs")


def bronze_job_definitions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return job definitions with their settings flattened."""
    return build_table(spark, source, settings, "pipelines")


def bronze_dlt_definitions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return DLT pipeline definitions with their latest updates as strings."""
    return build_table(spark, source, settings, "dlt_pipelines")


def bronze_sql_warehouses(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the SQL warehouse listing."""
    return build_table(spark, source, settings, "sql_warehouses")


def bronze_sql_query_history(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the SQL query history within the lookback window."""
    return build_table(spark, source, settings, "sql_query_history")


def bronze_job_history(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return job runs from the system table within the lookback window."""
    return build_table(spark, source, settings, "job_history")


def bronze_cluster_metadata(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the full version history of each cluster."""
    return build_table(spark, source, settings, "cluster_metadata")


def bronze_table_metadata(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the inventory of base tables."""
    return build_table(spark, source, settings, "table_metadata")


def bronze_monitor_clusters(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return startup attempt, success and failure counts per cluster and resource."""
    return build_table(spark, source, settings, "monitor_clusters")


def bronze_monitor_storage(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return connection attempt and error counts per storage account and resource."""
    return build_table(spark, source, settings, "monitor_storage")


def bronze_monitor_workspace(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return uptime check and downtime event counts per resource."""
    return build_table(spark, source, settings, "monitor_workspace")


def silver_infra_health(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return clusters with their state flags, age and startup counts from the diagnostics log."""
    return build_table(spark, source, settings, "infra_health")


def silver_job_health(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return job runs with their duration in minutes, failure flag and job definition."""
    return build_table(spark, source, settings, "pipeline_health")


def silver_dlt_health(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return DLT pipelines with an active flag."""
    return build_table(spark, source, settings, "dlt_health")


def silver_query_history(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return queries within the lookback window with a slow-query flag."""
    return build_table(spark, source, settings, "query_history")


def silver_table_accessibility(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return base tables with their row count and last access time."""
    return build_table(spark, source, settings, "table_accessibility")


def gold_infra_metrics(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return startup success rate, failure count, mean cluster age and errored cluster count."""
    settings = settings or Settings.default()
    return dashboards.infrastructure_tab(
        build_scratch_marts_with_upstream(spark, source, settings, "infra_metrics")
    )


def gold_job_metrics(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return run, success and failure counts and mean duration per job."""
    return build_table(spark, source, settings, "pipeline_metrics")


def gold_dlt_metrics(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return total and active record counts per DLT pipeline."""
    return build_table(spark, source, settings, "dlt_metrics")


def gold_data_product_metrics(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return total and stale table counts per catalog."""
    settings = settings or Settings.default()
    marts = build_scratch_marts_with_upstream(
        spark, source, settings, "data_product_metrics"
    )
    return dashboards.data_products_tab(marts)


def gold_query_performance_metrics(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return mean query duration and slow and total query counts for the lookback window."""
    settings = settings or Settings.default()
    return dashboards.queries_tab(
        build_scratch_marts_with_upstream(
            spark, source, settings, "query_performance_metrics"
        )
    )


def infra_health_view(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each cluster's startup success rate and age."""
    return build_view(spark, source, settings, "infra_health_view")


def job_health_view(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each run with its job's run count, failure count and mean duration."""
    return build_view(spark, source, settings, "pipeline_health_view")


def data_product_health_view(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return base tables classified as stale or active."""
    return build_view(spark, source, settings, "data_product_health_view")


def dashboard_infra(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the infrastructure tab: cluster startup reliability and errored cluster count."""
    settings = settings or Settings.default()
    return dashboards.infrastructure_tab(
        build_scratch_marts(spark, source, settings, "infra_metrics")
    )


def dashboard_job_failures(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the jobs tab: the most frequently failing jobs."""
    settings = settings or Settings.default()
    return dashboards.jobs_tab(
        build_scratch_marts(spark, source, settings, "pipeline_metrics")
    )


def dashboard_data_product(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the data products tab: stale table counts per catalog."""
    settings = settings or Settings.default()
    return dashboards.data_products_tab(
        build_scratch_marts(spark, source, settings, "data_product_metrics")
    )


def dashboard_query_performance(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the queries tab: query latency metrics."""
    settings = settings or Settings.default()
    return dashboards.queries_tab(
        build_scratch_marts(spark, source, settings, "query_performance_metrics")
    )
