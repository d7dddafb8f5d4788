"""Run incremental loads and streaming jobs concurrently, publishing results in one namespace."""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.incremental.current_runs import CurrentRuns
from telemetry_marts.incremental.poll_history import JobDefinitionHistory
from telemetry_marts.incremental.query_history import RollingQueryHistory
from telemetry_marts.incremental.storage_rollup import DailyStorageRollup
from telemetry_marts.session import (
    run_concurrently,
    run_actions_concurrently,
    scratch_path,
)
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.publishing import LiveResults
from telemetry_marts.sources.feeds import Source
from telemetry_marts.streaming.clusters import (
    ClusterMonitor,
    ClusterStartups,
    ClusterStateChanges,
)
from telemetry_marts.streaming.jobs import JobMetrics
from telemetry_marts.streaming.landing import DiagnosticsLanding
from telemetry_marts.streaming.replays import DELIVERIES_DIR, replay_deliveries
from telemetry_marts.streaming.statements import QueryPerformance, UserSessions
from telemetry_marts.streaming.storage import StorageErrorAlerts
from telemetry_marts.streaming.workspaces import (
    WorkspaceAvailability,
    WorkspaceSilences,
)

DASHBOARD_STREAMS = (
    DiagnosticsLanding,
    ClusterMonitor,
    ClusterStartups,
    ClusterStateChanges,
    JobMetrics,
    QueryPerformance,
    UserSessions,
    StorageErrorAlerts,
    WorkspaceAvailability,
    WorkspaceSilences,
)


def load_live_results(results: LiveResults, source: Source, settings: Settings) -> None:
    """Replay archived feeds through the ten streaming jobs and four loads that dashboards read.

    Each result is queryable as soon as its job starts. The load is idempotent: rerunning an
    interrupted or completed load with the same feeds and as-of time does not double-count rows.
    """
    spark = results.spark
    factories_by_dir = defaultdict(list)
    for job_class in DASHBOARD_STREAMS:
        # A job that started on its own deliveries would reprocess the shared ones as new rows.
        job_dir = f"{job_class.result_name}/{DELIVERIES_DIR}"
        directory = (
            job_dir
            if (results.root / job_dir).exists()
            else f"{DELIVERIES_DIR}/{job_class.feed}"
        )
        static_inputs = job_class.static_inputs(spark, source)
        factories_by_dir[directory].append(
            partial(results.open, job_class, settings, **static_inputs)
        )

    def replay_streams(directory: str) -> None:
        replay_deliveries(factories_by_dir[directory], source, results.root / directory)

    run_actions_concurrently(
        spark,
        lambda: results.open(CurrentRuns).replay(source),
        lambda: results.open(JobDefinitionHistory).replay(source),
        lambda: results.open(RollingQueryHistory).replay(source, settings),
        lambda: results.open(DailyStorageRollup).replay(source, settings),
        *(partial(replay_streams, directory) for directory in factories_by_dir),
    )


def describe_results(results: LiveResults) -> DataFrame:
    """Return each result view's row count, columns and maximum of its first timestamp column."""

    def describe_view(name: str) -> DataFrame:
        df = results.spark.table(f"{results.namespace}.{name}")
        timestamp_columns = (
            F.col(column) for column, dtype in df.dtypes if dtype == "timestamp"
        )
        return df.agg(
            F.lit(name).alias("result_name"),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.max(next(timestamp_columns, F.lit(None).cast("timestamp"))).alias(
                "latest_time"
            ),
        )

    return union_by_name(
        run_concurrently(results.spark, describe_view, results.names())
    )


def publish_live_results(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Run the live jobs in a new namespace and summarize each result from a separate session."""
    root = scratch_path(spark, "live")
    namespace = f"scratch_{uuid.uuid4().hex[:12]}"
    load_live_results(
        LiveResults(spark, root, namespace), source, settings or Settings.default()
    )

    report_path = scratch_path(spark, "live-report")
    describe_results(LiveResults(spark.newSession(), root, namespace)).write.parquet(
        report_path
    )
    return spark.read.parquet(report_path)
