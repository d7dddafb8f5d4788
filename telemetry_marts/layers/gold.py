"""Gold: the figures on the dashboards.

Every figure is a count, sum or mean, so each task reduces its rows before the one shuffle. The
two single-row tables sum flags rather than count them: without input they then show null ("no
data"), not a reassuring 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import is_slow, is_stale, run_failed, run_succeeded
from telemetry_marts.functions.values import flag, ratio
from telemetry_marts.settings import Settings


def infra_metrics(infra_health: DataFrame) -> DataFrame:
    """One row. The success rate pools all attempts; it is not a mean of per-cluster rates."""
    success_rate = ratio(
        F.sum("monitor_startup_success"), F.sum("monitor_startup_attempts")
    )
    return infra_health.agg(
        success_rate.alias("cluster_startup_success_rate"),
        F.sum("monitor_startup_failures").alias("cluster_startup_failure_count"),
        F.avg("cluster_age_hours").alias("avg_cluster_age_hours"),
        F.sum("startup_failure").alias("cluster_error_count"),
    )


def job_metrics(job_health: DataFrame) -> DataFrame:
    """Runs, outcomes and mean duration per job and name."""
    return job_health.groupBy("job_id", "name").agg(
        F.count("*").alias("total_runs"),
        F.count_if(run_succeeded()).alias("successful_runs"),
        F.count_if(run_failed()).alias("failed_runs"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )


def dlt_metrics(dlt_health: DataFrame) -> DataFrame:
    """Listed and active entries per declarative data flow."""
    return dlt_health.groupBy("pipeline_id", "name").agg(
        F.count("*").alias("dlt_pipeline_count"),
        F.sum("is_active").alias("active_dlt_pipelines"),
    )


def data_product_metrics(tables: DataFrame, settings: Settings) -> DataFrame:
    """Tables and stale tables per catalog."""
    return tables.groupBy("catalog_name").agg(
        F.count("*").alias("table_count"),
        F.count_if(is_stale("last_access_time", settings)).alias("stale_table_count"),
    )


def query_performance_metrics(
    query_history: DataFrame, settings: Settings
) -> DataFrame:
    """One row. Statements without a duration are counted but not averaged."""
    return query_history.agg(
        F.avg("execution_time_ms").alias("avg_query_ms"),
        F.sum(flag(is_slow(settings, "execution_time_ms"))).alias("slow_query_count"),
        F.count("*").alias("query_count"),
    )
