"""Prepare the job runs, SQL statements and log events used as report inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.functions.payloads import extract_json_properties
from telemetry_marts.functions.rules import FAILURE_STATUS, in_category
from telemetry_marts.functions.values import ColumnOrName

# Maps each output column to its JSON property in the diagnostics log payload.
LOG_PROPERTIES = {
    "cluster_id": "ClusterId",
    "storage_account": "storage_account_name",
    "request_id": "request_id",
    "operation": "operation",
    "reason": "reason",
    "latency_ms": "latency_ms",
}


def deduplicate_runs(job_history_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per run, with ``job_id``, ``run_id`` and the given columns.

    Rows for the same run are exact duplicates, so a distinct over just these columns is enough. It
    runs as a hash aggregate and drops duplicates before the shuffle.
    """
    return job_history_df.select("job_id", "run_id", *columns).distinct()


def deduplicate_statements(
    query_history_df: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return one row per ``query_id``, with the given columns; see :func:`deduplicate_runs`."""
    return query_history_df.select("query_id", *columns).distinct()


def with_log_properties(log_df: DataFrame, *columns: str) -> DataFrame:
    """Replace the payload with the given ``LOG_PROPERTIES`` string columns, defaulting to ''."""
    properties = extract_json_properties(
        "properties_s", *(LOG_PROPERTIES[column] for column in columns)
    )
    return (
        log_df.select("*", properties.alias(*columns))
        .drop("properties_s")
        .fillna("", columns)
    )


def cluster_events(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter the log to cluster events and extract their ``cluster_id``."""
    return with_log_properties(
        log_df.filter(in_category("Clusters")), "cluster_id", *extra_columns
    )


def storage_events(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter the log to storage events and extract their ``storage_account``."""
    events_df = log_df.filter(in_category("Storage"))
    return with_log_properties(events_df, "storage_account", *extra_columns)


def log_events_with_entity(log_df: DataFrame) -> DataFrame:
    """Return cluster, storage and workspace events, with ``entity`` identifying the resource."""
    events_df = log_df.filter(F.col("category").isin(*FAILURE_STATUS))
    payload = F.when(~in_category("Workspace"), F.col("properties_s"))
    entity = (
        F.when(in_category("Clusters"), F.col("cluster_id"))
        .when(in_category("Storage"), F.col("storage_account"))
        .otherwise(F.col("resource_id"))
    )
    id_columns = ("cluster_id", "storage_account")
    parsed_df = with_log_properties(
        events_df.withColumn("properties_s", payload), *id_columns
    )
    return parsed_df.withColumn("entity", entity).drop(*id_columns)
