"""Maintain the query history and its dashboard metrics incrementally by day."""

from __future__ import annotations

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import is_recent, is_slow
from telemetry_marts.functions.times import DAY, utc_day
from telemetry_marts.functions.values import exact_sum, ratio, sum_columns
from telemetry_marts.incremental.deliveries import split_near_end
from telemetry_marts.layers.bronze import recent_history
from telemetry_marts.session import scratch_path
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.merging import append_new_rows
from telemetry_marts.sinks.publishing import LiveJob
from telemetry_marts.sinks.saved_table import SavedTable
from telemetry_marts.sources.feeds import Source, read_days, read_feed


class RollingQueryHistory(LiveJob):
    """Deduplicated statements within the lookback window, partitioned by start date.

    The ``statements`` table stores all feed columns; the published result exposes a subset.
    """

    result_name = "query_history_incremental"
    result_columns = """
        query_id string, start_date date, start_time timestamp, duration_ms bigint,
        warehouse_id string, ingestion_ts timestamp
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.statements = SavedTable(
            spark, f"{root}/statements", "start_date", gather=True
        )

    def load(self, delivery: DataFrame, settings: Settings) -> int:
        """Insert new statements, delete expired ones, and return the number inserted.

        The load is idempotent. Partitions with no inserts or deletes are not rewritten.
        """
        recent = recent_history(delivery, settings).withColumn(
            "start_date", utc_day("start_time")
        )
        inserted_count = append_new_rows(self.statements, recent, ["query_id"])
        self._expire(settings)
        self.publish()
        return inserted_count

    def replay(self, source: Source, settings: Settings, days: int = 3) -> None:
        """Replay daily loads from an archive up to ``settings.as_of``, then retry the last one.

        Each statement goes to the first load after its end time, falling back to the last load.
        """
        daily_settings = [
            settings.days_earlier(days_ago) for days_ago in reversed(range(days))
        ]
        statements = read_feed(self.spark, source, "raw_query_history")
        boundaries = [load_settings.as_of for load_settings in daily_settings[:-1]]
        with split_near_end(statements, "raw_query_history", boundaries) as deliveries:
            for delivery, load_settings in zip(deliveries, daily_settings):
                self.load(delivery, load_settings)
            self.load(deliveries[-1], settings)

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.statements.as_sql()}"

    def _expire(self, settings: Settings) -> None:
        cutoff_date = settings.lookback_start.date()
        partition_dates = self.statements.dates()
        self.statements.drop_dates(
            {day for day in partition_dates if day < cutoff_date}
        )
        if (
            cutoff_date in partition_dates
            and settings.lookback_start.time() != time.min
        ):
            retained = self.statements.read({cutoff_date}).filter(
                is_recent("start_time", settings)
            )
            self.statements.replace(retained, {cutoff_date})


def query_history_incremental(
    spark: SparkSession, source: Source, settings: Settings | None = None, days: int = 3
) -> DataFrame:
    """Replay daily loads up to ``settings.as_of``, retry the last, and return the stored rows."""
    history = RollingQueryHistory(spark, scratch_path(spark, "query-history"))
    history.replay(source, settings or Settings.default(), days)
    return history.read()


class QueryMetricsHistory:
    """Daily midnight snapshots that preserve the query dashboard metrics a refresh overwrites."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.snapshots = SavedTable(
            spark, f"{root}/snapshots", "snapshot_date", gather=True
        )

    def backfill(
        self, source: Source, start_date: date, end_date: date, settings: Settings
    ) -> None:
        """Compute snapshots for the inclusive date range and overwrite only those partitions."""
        if start_date > end_date:
            raise UsageError(
                f"The first date {start_date} is after the last date {end_date}"
            )
        date_range = start_date - settings.lookback_days * DAY, end_date - DAY
        statements = read_days(
            self.snapshots.spark, source, "raw_query_history", *date_range
        )
        self.snapshots.replace(
            _build_snapshots(statements, start_date, end_date, settings), dates=()
        )

    def read(self) -> DataFrame:
        """Return one row per backfilled date."""
        return self.snapshots.read()


def _build_snapshots(
    statements: DataFrame, start_date: date, end_date: date, settings: Settings
) -> DataFrame:
    """Build all snapshots in one pass, adding each day's totals to every snapshot covering it."""
    daily_totals = (
        statements.withColumn("day", utc_day("start_time"))
        .groupBy("day")
        .agg(
            F.count("*").alias("query_count"),
            F.count_if(is_slow(settings)).alias("slow_query_count"),
            F.count("duration_ms").alias("timed_count"),
            exact_sum("duration_ms").alias("total_ms"),
        )
    )
    snapshot_dates = F.sequence(
        F.greatest(F.date_add("day", 1), F.lit(start_date)),
        F.least(F.date_add("day", settings.lookback_days), F.lit(end_date)),
    )
    date_spine = F.sequence(F.lit(start_date), F.lit(end_date))
    one_row = statements.sparkSession.range(1, numPartitions=1)
    return (
        union_by_name(
            [
                daily_totals.withColumn("snapshot_date", F.explode(snapshot_dates)),
                one_row.select(F.explode(date_spine).alias("snapshot_date")),
            ]
        )
        .groupBy("snapshot_date")
        .agg(
            ratio(F.sum("total_ms"), F.sum("timed_count")).alias("avg_query_ms"),
            F.sum("slow_query_count").alias("slow_query_count"),
            *sum_columns("query_count"),
        )
    )


def query_metrics_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    days: int = 14,
) -> DataFrame:
    """Backfill the query dashboard metrics for the ``days`` days through ``settings.as_of``."""
    settings = settings or Settings.default()
    history = QueryMetricsHistory(spark, scratch_path(spark, "query-metrics"))
    end_date = settings.as_of.date()
    history.backfill(source, end_date - timedelta(days=days - 1), end_date, settings)
    return history.read()
