"""Alerts on bursts of storage connection errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import in_category
from telemetry_marts.functions.times import utc_week
from telemetry_marts.functions.values import sum_columns
from telemetry_marts.layers.bronze import aggregate_connectivity_counts
from telemetry_marts.operators.bloom import bloom_prefilter, maybe_bloom_prefilter
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.saved_table import Batch
from telemetry_marts.sources.feeds import Source
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.runner import StreamJob

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
WINDOW_KEYS = ["storage_account", "window_start"]
COUNT_COLUMNS = ("connectivity_attempts", "connectivity_errors")
HAS_ENOUGH_ERRORS = "connectivity_errors >= 3"
IS_HALF_FAILING = "2 * connectivity_errors >= connectivity_attempts"


class StorageErrorAlerts(StreamJob):
    """Detects sliding windows in which at least half of a storage account's connections failed.

    Counts are retained for every window, since late rows can raise or clear an alert. Each batch
    checks the windows it may have changed against the minimum error count and writes qualifying
    totals to ``alerts``. Totals never decrease, so a window's maximum is also its latest value.
    """

    name = "storage-error-alerts"
    result_name = "stream_storage_error_alerts"
    feed = "raw_diagnostics"
    columns = ("time_generated", "category", "status_s", "properties_s")
    result_columns = """
        storage_account string, window_start timestamp, connectivity_attempts bigint,
        connectivity_errors bigint
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.windows = self.tally(
            "windows", WINDOW_KEYS, **dict.fromkeys(COUNT_COLUMNS, "sum")
        )
        self.alerts = self.tally(
            "alerts", WINDOW_KEYS, **dict.fromkeys(COUNT_COLUMNS, "max")
        )

    def wants(self) -> Column:
        return in_category("Storage") & F.isnotnull("time_generated")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.windows.add_unfolded(_window_counts(batch_df), batch)
        partials_table = self.windows.parts
        changed = partials_table.read_last_append()
        (min_window_start,) = changed.agg(F.min(F.unix_seconds("window_start"))).first()
        in_range = F.col("window_start") >= F.timestamp_seconds(F.lit(min_window_start))
        partials = partials_table.read(partials_table.last_append_dates()).filter(
            in_range
        )
        error_partials = maybe_bloom_prefilter(
            partials.filter("connectivity_errors > 0"), changed, WINDOW_KEYS
        )
        error_counts = error_partials.groupBy(*WINDOW_KEYS).agg(
            *sum_columns("connectivity_errors")
        )
        candidates = bloom_prefilter(
            partials, error_counts.filter(HAS_ENOUGH_ERRORS), WINDOW_KEYS
        )
        grouped = candidates.groupBy(*WINDOW_KEYS, "week")
        self.alerts.add(
            grouped.agg(*sum_columns(*COUNT_COLUMNS)).filter(HAS_ENOUGH_ERRORS), batch
        )

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.alerts.as_sql()} WHERE {IS_HALF_FAILING}"


def _window_counts(diagnostics: DataFrame) -> DataFrame:
    """Pre-aggregate by slide interval, so only counts are replicated across overlapping windows."""
    bucketed = diagnostics.withColumn(
        "slide", F.window("time_generated", WINDOW_SLIDE)["start"]
    )
    window = F.window("slide", WINDOW_LENGTH, WINDOW_SLIDE)
    return (
        aggregate_connectivity_counts(bucketed, "storage_account", "slide")
        .filter("storage_account != ''")
        .select(
            "storage_account", window["start"].alias("window_start"), *COUNT_COLUMNS
        )
        .withColumn("week", utc_week("window_start"))
    )


def stream_storage_error_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the log to find bursts of connection errors per storage account."""
    return replay(StorageErrorAlerts, spark, source)
