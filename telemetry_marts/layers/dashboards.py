"""Queries for the dashboard tabs, served from the saved gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.values import sum_columns
from telemetry_marts.sinks.marts import Marts


def infrastructure_tab(marts: Marts) -> DataFrame:
    """Return the startup success rate, startup failures, average cluster age and error count."""
    return marts.read("gold", "infra_metrics")


def jobs_tab(marts: Marts) -> DataFrame:
    """Return metrics for all jobs, sorted by failed runs in descending order."""
    return marts.read("gold", "pipeline_metrics").orderBy(
        F.desc("failed_runs"), "job_id", "name"
    )


def data_products_tab(marts: Marts) -> DataFrame:
    """Return total and stale table counts per catalog."""
    return marts.read("gold", "data_product_metrics")


def queries_tab(marts: Marts) -> DataFrame:
    """Return the average query duration and the slow and total query counts."""
    return marts.read("gold", "query_performance_metrics")


def overview_tab(marts: Marts) -> DataFrame:
    """Return a single row of platform KPIs from all five gold tables."""
    tables = (
        "infra_metrics",
        "pipeline_metrics",
        "dlt_metrics",
        "data_product_metrics",
        "query_performance_metrics",
    )
    return union_by_name(marts.read("gold", name) for name in tables).agg(
        F.max("cluster_startup_success_rate").alias("cluster_startup_success_rate"),
        *sum_columns("total_runs", "failed_runs", "active_dlt_pipelines"),
        *sum_columns(
            "table_count", "stale_table_count", "query_count", "slow_query_count"
        ),
        F.max("avg_query_ms").alias("avg_query_ms"),
    )


TABS = {
    "overview": overview_tab,
    "infrastructure": infrastructure_tab,
    "jobs": jobs_tab,
    "data_products": data_products_tab,
    "queries": queries_tab,
}
