"""Streaming query history views: hourly metrics per warehouse, and user sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import is_slow, statement_failed
from telemetry_marts.functions.text import user_name
from telemetry_marts.functions.times import (
    MICROSECOND,
    time_bucket_index,
    utc_day,
    utc_hour,
    utc_week,
)
from telemetry_marts.functions.values import exact_sum, flag
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.merging import append_new_rows
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from telemetry_marts.sources.feeds import Source
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.runner import StreamJob

# A gap longer than this between a user's statement start times begins a new session.
SESSION_GAP = timedelta(minutes=30)


def _deduplicate_batch(
    seen_table: SavedTable, statements: DataFrame, batch: Batch
) -> DataFrame:
    """Return the statements not seen in earlier batches. A retried batch returns the same rows."""
    dated_statements = statements.withColumn("day", utc_day("start_time"))
    append_new_rows(seen_table, dated_statements, ["query_id"], batch, "start_time")
    return seen_table.read_last_append().withColumn("week", utc_week("start_time"))


class QueryPerformance(StreamJob):
    """Aggregates query count, slow query count and mean duration by warehouse and hour."""

    name = "query-performance"
    result_name = "stream_query_performance"
    feed = "raw_query_history"
    columns = ("query_id", "warehouse_id", "start_time", "duration_ms")
    static_feeds = {"warehouses": "raw_warehouses"}
    result_columns = """
        warehouse_id string, hour_start timestamp, name string, query_count bigint,
        slow_query_count bigint, avg_query_ms double
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings, warehouses: DataFrame
    ) -> None:
        super().__init__(spark, root, settings)
        self.names = warehouses.selectExpr("id AS warehouse_id", "name")
        self.seen = self.table("seen", "day", gather=True)
        sums = dict.fromkeys(
            ("query_count", "slow_query_count", "timed_count", "total_ms"), "sum"
        )
        self.hours = self.tally(
            "hours", ["warehouse_id", "hour_start"], **sums, name="max"
        )

    def wants(self) -> Column:
        return F.isnotnull("start_time")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts = (
            _deduplicate_batch(self.seen, batch_df, batch)
            .withColumn("hour_start", utc_hour("start_time"))
            .groupBy("warehouse_id", "hour_start", "week")
            .agg(
                F.count("*").alias("query_count"),
                F.count_if(is_slow(self.settings)).alias("slow_query_count"),
                F.count("duration_ms").alias("timed_count"),
                exact_sum("duration_ms").alias("total_ms"),
            )
        )
        self.hours.add(counts.join(self.names, "warehouse_id", "left"), batch)

    def result_sql(self) -> str:
        avg_expr = "try_divide(double(total_ms), timed_count)"
        return f"SELECT *, {avg_expr} AS avg_query_ms FROM {self.hours.as_sql()}"


class UserSessions(StreamJob):
    """Sessionizes each user's statements by inactivity gap.

    Time buckets are as wide as the session gap, so a user's statements in a bucket share a session.
    Only one interval is stored per user and bucket, and a late statement that merges two sessions
    updates only its own bucket.
    """

    name = "user-sessions"
    result_name = "stream_user_sessions"
    feed = "raw_query_history"
    columns = ("query_id", "user_email", "start_time", "duration_ms", "error_message")
    counts = ("query_count", "slow_query_count", "failed_queries")
    result_columns = """
        user_email string, first_start timestamp, last_start timestamp, query_count bigint,
        slow_query_count bigint, failed_queries bigint
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.seen = self.table("seen", "day", gather=True)
        aggregations = {
            "first_start": "min",
            "last_start": "max",
            **dict.fromkeys(self.counts, "sum"),
        }
        self.spans = self.tally("spans", ["user_email", "slot"], **aggregations)

    def wants(self) -> Column:
        return F.isnotnull("start_time")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "query_id",
            user_name("user_email").alias("user_email"),
            "start_time",
            is_slow(self.settings).alias("slow"),
            statement_failed().alias("failed"),
        ).filter("user_email IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        derived_columns = {
            "slot": time_bucket_index("start_time", SESSION_GAP),
            "first_start": F.col("start_time"),
            "last_start": F.col("start_time"),
            "query_count": F.lit(1),
            "slow_query_count": flag(F.col("slow")),
            "failed_queries": flag(F.col("failed")),
        }
        self.spans.add(
            _deduplicate_batch(self.seen, batch_df, batch).withColumns(derived_columns),
            batch,
        )

    def result_sql(self) -> str:
        window_spec = "(PARTITION BY user_email ORDER BY slot)"
        gap_micros = SESSION_GAP // MICROSECOND
        return f"""
            WITH spans AS (
                SELECT *, unix_micros(first_start) - unix_micros(lag(last_start) OVER {window_spec})
                          AS pause
                FROM {self.spans.as_sql()}
            )
            SELECT user_email, min(first_start) AS first_start, max(last_start) AS last_start,
                   {", ".join(f"sum({name}) AS {name}" for name in self.counts)}
            FROM (SELECT *, count_if(pause > {gap_micros}) OVER {window_spec} AS session FROM spans)
            GROUP BY user_email, session
        """


def stream_query_performance(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Stream the query history into hourly metrics per warehouse."""
    return replay(QueryPerformance, spark, source, settings)


def stream_user_sessions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Stream the query history into sessions to find users affected by slow or failed queries."""
    return replay(UserSessions, spark, source, settings)
