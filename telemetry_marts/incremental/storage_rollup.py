"""Incremental daily storage connectivity rollup that handles late-arriving log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.times import utc_day
from telemetry_marts.functions.values import sum_columns
from telemetry_marts.incremental.deliveries import split_at_boundaries
from telemetry_marts.layers.bronze import aggregate_connectivity_counts
from telemetry_marts.session import scratch_path
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.merging import merge
from telemetry_marts.sinks.publishing import LiveJob
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from telemetry_marts.sources.feeds import Source, read_feed

ROLLUP_KEYS = ("event_date", "storage_account", "resource_id")


class DailyStorageRollup(LiveJob):
    """Connection attempts and errors per day, storage account and resource."""

    result_name = "monitor_storage_incremental"
    result_columns = """
        event_date date, storage_account string, resource_id string, connectivity_attempts bigint,
        connectivity_errors bigint, last_check timestamp
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.rollup = SavedTable(spark, f"{root}/rollup", "event_date", gather=True)

    def apply(self, log: DataFrame, batch: Batch) -> None:
        """Merge newly received log rows into the rollup by event date.

        The batch is committed together with the new counts, so retries do not double-count.
        """
        valid_rows = log.filter("time_generated IS NOT NULL")
        events = valid_rows.withColumn("event_date", utc_day("time_generated"))
        merge(
            self.rollup,
            aggregate_connectivity_counts(events, *ROLLUP_KEYS),
            _merge_counts,
            batch,
        )
        self.publish()

    def replay(self, source: Source, settings: Settings) -> None:
        """Replay an archived log: the backlog, second-to-last day (twice) and latest rows."""
        boundaries = [settings.days_earlier(days_ago).as_of for days_ago in (2, 1)]
        log = read_feed(self.spark, source, "raw_diagnostics")
        backlog, previous_day, latest = split_at_boundaries(
            log, "raw_diagnostics", boundaries
        )
        self.apply(backlog, Batch("backlog"))
        self.apply(previous_day, Batch("one day"))
        self.apply(previous_day, Batch("one day"))
        self.apply(latest, Batch("newest"))

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.rollup.as_sql()}"


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*ROLLUP_KEYS).agg(
        *sum_columns("connectivity_attempts", "connectivity_errors"),
        F.max("last_check").alias("last_check"),
    )


def monitor_storage_incremental(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Build the rollup from the backlog, second-to-last day (applied twice) and latest rows."""
    rollup = DailyStorageRollup(spark, scratch_path(spark, "storage-rollup"))
    rollup.replay(source, settings or Settings.default())
    return rollup.read()
