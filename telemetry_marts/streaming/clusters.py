"""Streaming cluster views: startup counts, startup times and state changes."""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import in_category, is_recent
from telemetry_marts.functions.times import DAY, MICROSECOND, WEEK, utc_day, utc_week
from telemetry_marts.incremental.poll_history import PollHistory
from telemetry_marts.layers.bronze import compute_startup_metrics
from telemetry_marts.session import run_actions_concurrently
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.saved_table import Batch
from telemetry_marts.sources.events import cluster_events
from telemetry_marts.sources.feeds import Source
from telemetry_marts.sources.listings import CLUSTERS, LINE_COLUMNS
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.runner import StreamJob

# A start request with no outcome within this time is reported as unanswered.
STARTUP_TIMEOUT = timedelta(minutes=30)

REQUEST_KEYS = ("cluster_id", "request_id")
COUNT_COLUMNS = ("startup_attempts", "startup_success", "startup_failures")


class ClusterMonitor(StreamJob):
    """Maintains the cluster startup rollup by day, so old days drop out of the lookback window.

    If the window starts mid-day, that partial day is aggregated from ``instants``, which holds the
    same metrics per event time. The result therefore matches the batch rollup at any as-of time.
    """

    name = "monitor-clusters"
    result_name = "stream_monitor_clusters"
    feed = "raw_diagnostics"
    columns = ("time_generated", "category", "status_s", "properties_s", "resource_id")
    result_columns = """
        cluster_id string, resource_id string, startup_attempts bigint, startup_success bigint,
        startup_failures bigint, last_attempt timestamp
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        keys = ["event_date", "cluster_id", "resource_id"]
        sums = dict.fromkeys(COUNT_COLUMNS, "sum")
        self.rollup = self.tally("rollup", keys, **sums, last_attempt="max")
        self.instants = self.table("instants", "week")

    def wants(self) -> Column:
        return in_category("Clusters") & is_recent("time_generated", self.settings)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts = compute_startup_metrics(batch_df).withColumn(
            "week", utc_week("last_attempt")
        )
        self.instants.append(counts, batch)
        dated_counts = self.instants.read_last_append().withColumn(
            "event_date", utc_day("last_attempt")
        )
        self.rollup.add(dated_counts, batch)

    def result_sql(self) -> str:
        start = self.settings.current().lookback_start
        first_full_day = (start - MICROSECOND).date() + DAY
        weeks = {
            week for week in self.rollup.parts.dates() if first_full_day - week < WEEK
        }
        boundary_weeks = (
            {start.date() - start.weekday() * DAY}
            if start.time() != time.min
            else set()
        )
        select_list = (
            f"cluster_id, resource_id, {', '.join(COUNT_COLUMNS)}, last_attempt"
        )
        return f"""
            SELECT cluster_id, resource_id, {", ".join(f"sum({n}) AS {n}" for n in COUNT_COLUMNS)},
                   max(last_attempt) AS last_attempt
            FROM (
                SELECT {select_list} FROM {self.rollup.parts.as_sql(weeks)}
                WHERE event_date >= DATE '{first_full_day}'
                UNION ALL
                SELECT {select_list} FROM {self.instants.as_sql(boundary_weeks)}
                WHERE last_attempt >= TIMESTAMP '{start.isoformat()}'
                  AND last_attempt < TIMESTAMP '{first_full_day} 00:00:00Z'
            )
            GROUP BY cluster_id, resource_id
        """


class ClusterStartups(StreamJob):
    """Matches each cluster start request to its outcome.

    ``requests`` holds the minimum start time per request, regardless of batch order, and
    ``outcomes`` holds every outcome. A request's earliest outcome is used unless it precedes the
    start; in that rare case, the match is found by joining back to all outcomes.
    """

    name = "cluster-startup-times"
    result_name = "stream_cluster_startup_times"
    feed = "raw_diagnostics"
    columns = ("time_generated", "category", "status_s", "properties_s")
    result_columns = """
        cluster_id string, request_id string, started_at timestamp, outcome string,
        finished_at timestamp, startup_seconds double
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.requests = self.tally("requests", REQUEST_KEYS, started_at="min")
        self.outcomes = self.table("outcomes", "week")

    def wants(self) -> Column:
        has_startup_status = F.col("status_s").isin("Started", "Succeeded", "Failed")
        return (
            in_category("Clusters") & has_startup_status & F.isnotnull("time_generated")
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        starts = _request_events(batch_df.filter("status_s = 'Started'"))
        outcomes = _request_events(batch_df.filter("status_s != 'Started'"))
        run_actions_concurrently(
            self.spark,
            lambda: self.requests.add_unfolded(starts, batch),
            lambda: self.outcomes.append(outcomes, batch),
        )

    def result_sql(self) -> str:
        """Look up outcomes in the start's time bucket and the next, to reduce hot-key skew."""
        timeout_micros = STARTUP_TIMEOUT // MICROSECOND
        return f"""
            WITH starts AS (SELECT * FROM {self.requests.as_sql()} WHERE started_at IS NOT NULL),
            outcomes AS (
                SELECT * EXCEPT (started_at), unix_micros(finished_at) div {timeout_micros} AS slot
                FROM {self.outcomes.as_sql()}
            ),
            earliest AS (
                SELECT cluster_id, request_id,
                       min(finished_at) AS first_end, min(failed_at) AS first_failure
                FROM outcomes GROUP BY cluster_id, request_id
            ),
            requests AS (SELECT * FROM starts LEFT JOIN earliest USING (cluster_id, request_id)),
            unsettled AS (
                SELECT cluster_id, request_id, started_at,
                       unix_micros(started_at) div {timeout_micros} + step AS slot
                FROM requests LATERAL VIEW explode(array(0, 1)) AS step
                WHERE first_end < started_at
            ),
            looked_up AS (
                SELECT cluster_id, request_id,
                       min(finished_at) AS next_end, min(failed_at) AS next_failure
                FROM unsettled JOIN outcomes USING (cluster_id, request_id, slot)
                WHERE finished_at >= started_at
                GROUP BY cluster_id, request_id
            ),
            settled AS (
                SELECT cluster_id, request_id, started_at,
                       if(first_end < started_at, next_end, first_end) AS finished_at,
                       if(first_end < started_at, next_failure, first_failure) AS failed_at
                FROM requests LEFT JOIN looked_up USING (cluster_id, request_id)
            ),
            timed AS (
                SELECT *, unix_micros(finished_at) - unix_micros(started_at) AS micros FROM settled
            )
            SELECT cluster_id, request_id, started_at,
                   CASE WHEN micros IS NULL OR micros > {timeout_micros} THEN 'Unanswered'
                        WHEN failed_at = finished_at THEN 'Failed'
                        ELSE 'Succeeded' END AS outcome,
                   if(micros <= {timeout_micros}, finished_at, NULL) AS finished_at,
                   if(micros <= {timeout_micros}, micros / 1e6, NULL) AS startup_seconds
            FROM timed
        """


def _request_events(diagnostics: DataFrame) -> DataFrame:
    events = cluster_events(diagnostics, "request_id").filter(
        "'' NOT IN (cluster_id, request_id)"
    )
    return events.select(
        *REQUEST_KEYS,
        utc_week("time_generated").alias("week"),
        F.expr("if(status_s = 'Started', time_generated, NULL) AS started_at"),
        F.expr("if(status_s != 'Started', time_generated, NULL) AS finished_at"),
        F.expr("if(status_s = 'Failed', time_generated, NULL) AS failed_at"),
    )


class ClusterStateChanges(StreamJob):
    """Tracks state changes between consecutive polls of the cluster listing."""

    name = "cluster-state-changes"
    result_name = "stream_cluster_state_changes"
    feed = "raw_listing_lines"
    columns = LINE_COLUMNS
    result_columns = """
        cluster_id string, changed_at timestamp, from_state string, to_state string,
        from_state_since timestamp
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.states = PollHistory(spark, root, "cluster_id", ["state"])

    def wants(self) -> Column:
        return CLUSTERS.includes()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return CLUSTERS.entries(stream_df, ["cluster_id", "state"]).filter(
            "state IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.states.merge(batch_df, batch)

    def result_sql(self) -> str:
        return f"""
            SELECT cluster_id, valid_to AS changed_at, state AS from_state,
                   replaced_by.state AS to_state, valid_from AS from_state_since
            FROM {self.states.versions.as_sql()}
            WHERE valid_to IS NOT NULL
        """


def stream_monitor_clusters(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Stream the log into the cluster startup rollup. The final result matches the batch rollup."""
    return replay(ClusterMonitor, spark, source, settings)


def stream_cluster_startup_times(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the log to measure cluster startup durations and find unanswered start requests."""
    return replay(ClusterStartups, spark, source)


def stream_cluster_state_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Stream cluster listing polls into a state change feed, corrected as late polls arrive."""
    return replay(ClusterStateChanges, spark, source)
