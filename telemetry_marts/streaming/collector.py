"""Ingestion lag metrics for the diagnostics log collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import is_late_arrival
from telemetry_marts.functions.times import utc_hour, utc_week
from telemetry_marts.functions.values import flag
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.saved_table import Batch
from telemetry_marts.sources.feeds import Source
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.runner import StreamJob


class CollectorLag(StreamJob):
    """Aggregates deliveries, late deliveries and delay by category and hour received.

    Every delivery is counted, regardless of file arrival order or anomalous timestamps.
    """

    name = "collector-lag"
    result_name = "stream_collector_lag"
    feed = "raw_diagnostics"
    columns = ("category", "time_generated", "time_received")
    result_columns = """
        hour_start timestamp, category string, deliveries bigint, late_deliveries bigint,
        avg_delay_seconds double, max_delay_seconds double
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        sums = dict.fromkeys(
            ("deliveries", "late_deliveries", "timed", "total_micros"), "sum"
        )
        self.hours = self.tally(
            "hours", ["hour_start", "category"], **sums, max_micros="max"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        delay_micros = F.unix_micros("time_received") - F.unix_micros("time_generated")
        derived_columns = {
            "week": utc_week("time_received"),
            "hour_start": utc_hour("time_received"),
            "deliveries": F.lit(1),
            "late_deliveries": flag(is_late_arrival()),
            "timed": flag(delay_micros.isNotNull()),
            "total_micros": delay_micros.cast("decimal(38, 0)"),
            "max_micros": delay_micros,
        }
        self.hours.add(batch_df.withColumns(derived_columns), batch)

    def result_sql(self) -> str:
        return f"""
            SELECT *, try_divide(double(total_micros), timed) / 1e6 AS avg_delay_seconds,
                   max_micros / 1e6 AS max_delay_seconds
            FROM {self.hours.as_sql()}
        """


def stream_collector_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the log to measure ingestion lag, which limits the freshness of the live views."""
    return replay(CollectorLag, spark, source)
