"""Streaming ingestion of the diagnostics log into a deduplicated landing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.times import utc_day, utc_week
from telemetry_marts.session import run_actions_concurrently
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.merging import append_new_rows
from telemetry_marts.sinks.saved_table import Batch
from telemetry_marts.sources.feeds import Source
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.runner import StreamJob

# Deduplication key: rows that match on these columns are the same event.
EVENT_COLUMNS = (
    "time_generated",
    "category",
    "status_s",
    "properties_s",
    "resource_id",
)


class DiagnosticsLanding(StreamJob):
    """Writes ``events`` partitioned by event date; rows with no event time go to ``quarantine``.

    Each event is stored with a hash of its columns in ``digest``. Deduplication reads only the
    hashes for the hours a batch covers, never the stored payloads.
    """

    name = "diagnostics-landing"
    result_name = "stream_diagnostics_landing"
    feed = "raw_diagnostics"
    columns = (*EVENT_COLUMNS, "time_received")
    result_columns = """
        event_date date, time_generated timestamp, category string, status_s string,
        properties_s string, resource_id string
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.events = self.table("events", "event_date", gather=True)
        self.quarantine = self.table("quarantine", "received_week")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        events = batch_df.filter("time_generated IS NOT NULL").select(
            utc_day("time_generated").alias("event_date"),
            *EVENT_COLUMNS,
            _digest().alias("digest"),
        )
        invalid_events = batch_df.filter("time_generated IS NULL").withColumn(
            "received_week", utc_week("time_received")
        )
        run_actions_concurrently(
            self.spark,
            lambda: self.quarantine.append(invalid_events, batch),
            lambda: append_new_rows(
                self.events, events, ["digest"], batch, "time_generated"
            ),
        )

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.events.as_sql()}"


def _digest() -> Column:
    """Hash an event with SHA-256. Strings are length-prefixed to keep the encoding unambiguous."""
    fields = (
        f"coalesce(octet_length({name}), -1), {name}" for name in EVENT_COLUMNS[1:]
    )
    serialized = f"concat_ws(' ', unix_micros(time_generated), {', '.join(fields)})"
    return F.unhex(F.sha2(F.expr(serialized), 256))


def stream_diagnostics_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the log into a table with one row per event, despite duplicates and late arrivals."""
    return replay(DiagnosticsLanding, spark, source)
