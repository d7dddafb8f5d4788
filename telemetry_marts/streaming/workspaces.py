"""Streaming workspace views: daily availability and reporting gaps (silences)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import in_category
from telemetry_marts.functions.times import HOUR, MICROSECOND, utc_day, utc_week
from telemetry_marts.layers.bronze import aggregate_uptime_counts
from telemetry_marts.operators.intervals import merge_spans, spans_by_slot
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.merging import merge
from telemetry_marts.sinks.saved_table import Batch
from telemetry_marts.sources.feeds import Source
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.runner import StreamJob

# A gap longer than this between a workspace's consecutive checks is reported as a silence.
SILENCE_THRESHOLD = timedelta(hours=6)


class WorkspaceAvailability(StreamJob):
    """Aggregates uptime checks, downtime events and the availability ratio by workspace and day."""

    name = "workspace-availability"
    result_name = "stream_workspace_availability"
    feed = "raw_diagnostics"
    columns = ("time_generated", "category", "status_s", "resource_id")
    keys = ("resource_id", "event_date")
    result_columns = """
        resource_id string, event_date date, uptime_checks bigint, downtime_events bigint,
        availability double, last_check timestamp
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.availability = self.tally(
            "availability",
            self.keys,
            uptime_checks="sum",
            downtime_events="sum",
            last_check="max",
        )

    def wants(self) -> Column:
        return in_category("Workspace") & F.isnotnull("time_generated")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        date_columns = {
            "week": utc_week("time_generated"),
            "event_date": utc_day("time_generated"),
        }
        self.availability.add(
            aggregate_uptime_counts(
                batch_df.withColumns(date_columns), *self.keys, "week"
            ),
            batch,
        )

    def result_sql(self) -> str:
        uptime_ratio = "(uptime_checks - downtime_events) / uptime_checks"
        return f"SELECT *, {uptime_ratio} AS availability FROM {self.availability.as_sql()}"


class WorkspaceSilences(StreamJob):
    """Detects workspaces that stop reporting, which check counts alone cannot reveal.

    The table stores one row per active period of regular checks, along with the gap that follows.
    This is enough state to handle any late check, which extends a period, merges two periods or
    splits a gap, so individual checks are not stored.
    """

    name = "workspace-silences"
    result_name = "stream_workspace_silences"
    feed = "raw_diagnostics"
    columns = ("time_generated", "category", "resource_id")
    result_columns = """
        resource_id string, silent_since timestamp, resumed_at timestamp, silent_hours double
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.silences = self.table("silences")

    def wants(self) -> Column:
        return (
            in_category("Workspace")
            & F.isnotnull("resource_id")
            & F.isnotnull("time_generated")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        spans = spans_by_slot(
            batch_df, ["resource_id"], "time_generated", SILENCE_THRESHOLD
        )
        merge(self.silences, spans, _active_periods_with_next_start, batch)

    def result_sql(self) -> str:
        """Select gaps over the threshold, measuring an open-ended gap up to the as-of time."""
        gap_end = f"coalesce(resumed_at, TIMESTAMP '{self.settings.current().as_of.isoformat()}')"
        gap_micros = f"(unix_micros({gap_end}) - unix_micros(last_time))"
        return f"""
            SELECT *, last_time AS silent_since, {gap_micros} / {HOUR // MICROSECOND} AS silent_hours
            FROM {self.silences.as_sql()}
            WHERE {gap_micros} > {SILENCE_THRESHOLD // MICROSECOND}
        """


def _active_periods_with_next_start(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("resource_id").orderBy("first_time")
    active_periods = merge_spans(spans, ["resource_id"], SILENCE_THRESHOLD)
    return active_periods.withColumn(
        "resumed_at", F.lead("first_time").over(window_spec)
    )


def stream_workspace_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the log into daily availability metrics per workspace."""
    return replay(WorkspaceAvailability, spark, source)


def stream_workspace_silences(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Stream the log to find periods in which a workspace stopped reporting."""
    return replay(WorkspaceSilences, spark, source, settings)
