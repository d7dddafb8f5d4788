"""Bronze layer: raw feeds as flat, typed tables. Duplicates and invalid values are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import (
    is_any_log_failure,
    in_category,
    is_base_table,
    is_recent,
    log_failure,
)
from telemetry_marts.functions.times import elapsed_ms, from_epoch_ms
from telemetry_marts.functions.values import (
    ColumnOrName,
    as_json,
    count_equal,
    flag,
    array_as_json,
    sum_columns,
)
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import (
    cluster_events,
    log_events_with_entity,
    storage_events,
)

# Maps each rollup to its log category and its column aliases for the shared counts.
_ROLLUP_COLUMNS = {
    "monitor_clusters": (
        "Clusters",
        """entity AS cluster_id, resource_id, events AS startup_attempts,
        successes AS startup_success, failures AS startup_failures, last_time AS last_attempt""",
    ),
    "monitor_storage": (
        "Storage",
        """entity AS storage_account, resource_id, events AS connectivity_attempts,
        failures AS connectivity_errors, last_time AS last_check""",
    ),
    "monitor_workspace": (
        "Workspace",
        """resource_id, events AS uptime_checks, failures AS downtime_events,
        last_time AS last_check""",
    ),
}


def stamped(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add an ``ingestion_ts`` column set to ``settings.as_of``."""
    return rows.withColumn("ingestion_ts", F.lit(settings.as_of))


def clusters(listing: DataFrame, settings: Settings) -> DataFrame:
    """Return the cluster listing with epoch milliseconds converted to timestamps."""
    converted = listing.withColumns(
        {name: from_epoch_ms(name) for name in ("start_time", "terminated_time")}
    )
    return stamped(
        converted.withColumnRenamed("terminated_time", "terminate_time"), settings
    )


def flatten_runs(listing: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Flatten each run's state, convert epoch milliseconds to timestamps, and add a duration."""
    return listing.select(
        "run_id",
        "job_id",
        "run_name",
        "state.*",
        from_epoch_ms("start_time").alias("start_time"),
        from_epoch_ms("end_time").alias("end_time"),
        elapsed_ms("start_time", "end_time").alias("duration_ms"),
        F.col("trigger").alias("trigger_type"),
        "run_type",
        "attempt_number",
        *extra_columns,
    )


def job_runs(listing: DataFrame, settings: Settings) -> DataFrame:
    """Return all listed runs, regardless of state or age."""
    return stamped(flatten_runs(listing), settings)


def job_definitions(listing: DataFrame, settings: Settings) -> DataFrame:
    """Flatten job settings. Every job present in the listing is considered active."""
    flattened = listing.select(
        "job_id",
        "settings.name",
        F.lit("ACTIVE").alias("state"),
        as_json("settings.schedule").alias("schedule"),
        "settings.max_concurrent_runs",
        "settings.timeout_seconds",
    )
    return stamped(flattened, settings)


def dlt_definitions(listing: DataFrame, settings: Settings) -> DataFrame:
    """Return the DLT pipeline listing with ``latest_updates`` serialized as JSON."""
    return stamped(
        listing.withColumn("latest_updates", array_as_json("latest_updates")), settings
    )


def sql_warehouses(listing: DataFrame, settings: Settings) -> DataFrame:
    """Rename the listing's ``id`` to ``warehouse_id`` to match the query history's join key."""
    return stamped(listing.withColumnRenamed("id", "warehouse_id"), settings)


def recent_history(history: DataFrame, settings: Settings) -> DataFrame:
    """Return the statements or runs that started within the lookback window."""
    return stamped(history.filter(is_recent("start_time", settings)), settings)


def table_metadata(inventory: DataFrame, settings: Settings) -> DataFrame:
    """Return the table inventory, excluding views and external tables."""
    return stamped(inventory.filter(is_base_table()), settings)


def monitor_clusters(log: DataFrame, settings: Settings) -> DataFrame:
    """Count startup attempts and outcomes in the lookback window, per cluster and resource."""
    return aggregate_startup_counts(
        _filter_recent(log, settings), "cluster_id", "resource_id"
    )


def monitor_storage(log: DataFrame, settings: Settings) -> DataFrame:
    """Count connection attempts and errors in the lookback window, per account and resource."""
    return aggregate_connectivity_counts(
        _filter_recent(log, settings), "storage_account", "resource_id"
    )


def monitor_workspace(log: DataFrame, settings: Settings) -> DataFrame:
    """Count uptime checks and downtime events in the lookback window, per resource."""
    return aggregate_uptime_counts(_filter_recent(log, settings), "resource_id")


def aggregate_log_counts(log: DataFrame, settings: Settings) -> DataFrame:
    """Compute counts for all three rollups in one scan, for use with :func:`select_log_rollup`."""
    events = log_events_with_entity(_filter_recent(log, settings))
    return events.groupBy("category", "entity", "resource_id").agg(
        F.count("*").alias("events"),
        count_equal("status_s", "Succeeded").alias("successes"),
        F.count_if(is_any_log_failure()).alias("failures"),
        F.max("time_generated").alias("last_time"),
    )


def select_log_rollup(counts: DataFrame, table_name: str) -> DataFrame:
    """Select one rollup from the output of :func:`aggregate_log_counts`."""
    category, columns = _ROLLUP_COLUMNS[table_name]
    return counts.filter(in_category(category)).selectExpr(*columns.split(","))


def compute_startup_metrics(log: DataFrame) -> DataFrame:
    """Compute rollup inputs per cluster event. Each counts as an attempt, regardless of status."""
    return cluster_events(log).select(
        "cluster_id",
        "resource_id",
        F.lit(1).alias("startup_attempts"),
        flag(F.col("status_s") == "Succeeded").alias("startup_success"),
        flag(log_failure("Clusters")).alias("startup_failures"),
        F.col("time_generated").alias("last_attempt"),
    )


def aggregate_startup_counts(log: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate cluster events by ``keys``."""
    sums = sum_columns("startup_attempts", "startup_success", "startup_failures")
    last_attempt = F.max("last_attempt").alias("last_attempt")
    return compute_startup_metrics(log).groupBy(*keys).agg(*sums, last_attempt)


def aggregate_connectivity_counts(log: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate storage events by ``keys``."""
    return (
        storage_events(log)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("connectivity_attempts"),
            F.count_if(log_failure("Storage")).alias("connectivity_errors"),
            F.max("time_generated").alias("last_check"),
        )
    )


def aggregate_uptime_counts(log: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate workspace checks by ``keys``. A failed check alone does not count as downtime."""
    return (
        log.filter(in_category("Workspace"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("uptime_checks"),
            F.count_if(log_failure("Workspace")).alias("downtime_events"),
            F.max("time_generated").alias("last_check"),
        )
    )


def _filter_recent(log: DataFrame, settings: Settings) -> DataFrame:
    return log.filter(is_recent("time_generated", settings))
