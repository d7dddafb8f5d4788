"""Silver layer: bronze tables joined and enriched with the flags that gold metrics aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import is_slow, run_failed
from telemetry_marts.functions.times import HOUR, MINUTE, elapsed_ms, ms_to_unit
from telemetry_marts.functions.values import flag
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.settings import Settings


def with_state_flags(clusters: DataFrame) -> DataFrame:
    """Add flags for each cluster's current state. Neither is set for terminated clusters."""
    state = F.col("state")
    return clusters.withColumns(
        {
            "startup_success": flag(state == "RUNNING"),
            "startup_failure": flag(state == "ERROR"),
        }
    )


def with_age(clusters: DataFrame) -> DataFrame:
    """Add the hours from start to termination, or null if the cluster has not terminated."""
    lifetime_ms = elapsed_ms(
        F.unix_millis("start_time"), F.unix_millis("terminate_time")
    )
    return clusters.withColumn("cluster_age_hours", ms_to_unit(HOUR, lifetime_ms))


def with_monitor_prefix(rollup: DataFrame) -> DataFrame:
    """Prefix the log counter columns to distinguish them from the listing's state flags."""
    count_columns = [name for name in rollup.columns if name.startswith("startup_")]
    return rollup.withColumnsRenamed(
        {name: f"monitor_{name}" for name in count_columns}
    )


def with_run_outcome(runs: DataFrame) -> DataFrame:
    """Add each run's duration in minutes and a failure flag."""
    return runs.withColumns(
        {
            "duration_minutes": ms_to_unit(MINUTE, "duration_ms"),
            "is_failed": flag(run_failed()),
        }
    )


def infra_health(clusters: DataFrame, monitor_clusters: DataFrame) -> DataFrame:
    """Left join clusters to the log rollup, returning one row per cluster and logged resource.

    The log is pre-aggregated, so a cluster with many events does not skew the join.
    """
    enriched = with_age(with_state_flags(clusters))
    return enriched.join(with_monitor_prefix(monitor_clusters), "cluster_id", "left")


def job_health(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Left join runs to job definitions. A run is repeated for each matching definition."""
    jobs = definitions.withColumnRenamed("ingestion_ts", "job_ingestion_ts")
    return lookup_join(
        with_run_outcome(runs), jobs, ["job_id"], spread_by="run_id", how="left"
    )


def dlt_health(flows: DataFrame, settings: Settings) -> DataFrame:
    """Add an ``is_active`` flag to each DLT pipeline."""
    return flows.withColumn(
        "is_active", flag(F.col("state").isin(*settings.active_states))
    )


def query_history(statements: DataFrame, settings: Settings) -> DataFrame:
    """Add the execution time and a slow query flag to each statement."""
    return statements.withColumns(
        {
            "execution_time_ms": F.col("duration_ms"),
            "is_slow_query": flag(is_slow(settings)),
        }
    )


def table_accessibility(tables: DataFrame) -> DataFrame:
    """Return each base table with its row count and last access time."""
    return tables.select(
        "catalog_name", "schema_name", "table_name", "row_count", "last_access_time"
    )
