"""Handlers for the CLI subcommands. Each takes the parsed options."""

from __future__ import annotations

import inspect
from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from telemetry_marts.errors import FeedError, UsageError
from telemetry_marts.incremental.current_runs import CurrentRuns
from telemetry_marts.incremental.health_alerts import AlertThresholds, HealthAlerts
from telemetry_marts.incremental.listing_load import ListingTables
from telemetry_marts.incremental.poll_history import JobDefinitionHistory
from telemetry_marts.incremental.query_history import (
    QueryMetricsHistory,
    RollingQueryHistory,
)
from telemetry_marts.incremental.storage_rollup import DailyStorageRollup
from telemetry_marts.layers.dashboards import TABS
from telemetry_marts.plans import summaries
from telemetry_marts.plans.refresh import Refresh, resume_full_refresh, run_full_refresh
from telemetry_marts.plans.tables import SOURCE_GROUPS, TABLES
from telemetry_marts.registry import STREAM_JOBS, discover_batch_jobs, get_job_summary
from telemetry_marts.reports.quality import feed_quality_report
from telemetry_marts.session import build_session
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts, WriteResult
from telemetry_marts.sinks.publishing import Job, LiveResults, read_published
from telemetry_marts.sinks.saved_table import Batch, SavedTable, find_unused_folders
from telemetry_marts.sources.feeds import (
    Source,
    read_feed,
    read_feed_stream,
    select_feeds,
)
from telemetry_marts.sources.schemas import FEED_SCHEMAS
from telemetry_marts.streaming.live_results import describe_results, load_live_results

# Maps each incremental load target to its source feed.
LOAD_TARGETS = {
    "run-snapshot": "raw_job_runs",
    "run-polls": "raw_listing_lines",
    "job-definitions": "raw_listing_lines",
    "listings": "raw_listing_lines",
    "query-history": "raw_query_history",
    "storage-rollup": "raw_diagnostics",
}


def check(options: Namespace) -> None:
    """Write the feed quality report to the marts, and fail if too many rows fail a check."""
    marts = _build_marts(options)
    report = feed_quality_report(marts.spark, _load_source(marts.spark, options), marts)
    report.orderBy("feed", "check_name").show(truncate=False)
    failed_checks = report.filter(
        report.failed_rows > report.total_rows * options.max_failed_share
    )
    if check_names := sorted(
        f"{row.feed}.{row.check_name}" for row in failed_checks.collect()
    ):
        raise FeedError(f"Too many rows fail {', '.join(check_names)}")


def refresh(options: Namespace) -> None:
    """Rebuild all three layers, or one of them."""
    if options.group and options.layer != "bronze":
        raise UsageError("--group applies to the bronze layer only")
    marts = _build_marts(options)
    settings = _build_settings(options)
    match options.layer:
        case "all":
            results = run_full_refresh(
                marts, _load_source(marts.spark, options), settings
            )
        case "bronze":
            groups = options.group or SOURCE_GROUPS
            results = Refresh(marts, settings).bronze(
                _load_source(marts.spark, options), groups
            )
        case "silver":
            results = Refresh(marts, settings).silver()
        case _:
            results = Refresh(marts, settings).gold()
    _print_results(results)


def resume(options: Namespace) -> None:
    """Resume the latest full refresh with its original as-of time, skipping completed tables."""
    marts = _build_marts(options)
    _print_results(resume_full_refresh(marts, _load_source(marts.spark, options)))


def status(options: Namespace) -> None:
    """Show each saved table's size and the attempt that wrote it."""
    summaries.refresh_progress(_build_marts(options)).show(len(TABLES), truncate=False)


def unused_folders(options: Namespace) -> None:
    """List folders from superseded snapshots and aborted writes, for a retention job to delete."""
    for folder in find_unused_folders(build_session(), options.root):
        print(folder)


def dashboard(options: Namespace) -> None:
    """Show or export the data for one dashboard tab from the saved gold tables."""
    _write_or_show(TABS[options.tab](_build_marts(options)), options)


def list_jobs(options: Namespace) -> None:
    """List the jobs available to 'run', with a summary of each."""
    for name, job in sorted(discover_batch_jobs().items()):
        print(f"{name:34} {get_job_summary(job)}")


def run_job(options: Namespace) -> None:
    """Run a batch job (report, model or trial run) directly on the feeds."""
    spark = build_session()
    job = discover_batch_jobs()[options.job]
    accepts_settings = "settings" in inspect.signature(job).parameters
    kwargs = {"settings": _build_settings(options)} if accepts_settings else {}
    _write_or_show(job(spark, _load_source(spark, options), **kwargs), options)


def load(options: Namespace) -> None:
    """Merge one batch of a feed into an incremental table."""
    spark = build_session()
    batch_df = read_feed(
        spark, _load_source(spark, options), LOAD_TARGETS[options.target]
    )
    match options.target:
        case "run-snapshot":
            _open_live_job(options, CurrentRuns).merge_snapshot(batch_df)
        case "run-polls":
            _open_live_job(options, CurrentRuns).merge_polls(batch_df)
        case "job-definitions":
            _open_live_job(options, JobDefinitionHistory).merge_polls(batch_df)
        case "listings" if options.namespace:
            raise UsageError("The listings are several tables and publish no view")
        case "listings":
            ListingTables(spark, options.root).load(batch_df, _build_batch(options))
        case "query-history":
            _open_live_job(options, RollingQueryHistory).load(
                batch_df, _build_settings(options)
            )
        case "storage-rollup":
            _open_live_job(options, DailyStorageRollup).apply(
                batch_df, _build_batch(options)
            )


def backfill(options: Namespace) -> None:
    """Recompute the query dashboard metrics for a historical date range."""
    spark = build_session()
    history = QueryMetricsHistory(spark, options.root)
    history.backfill(
        _load_source(spark, options),
        options.first,
        options.last,
        _build_settings(options),
    )


def alerts(options: Namespace) -> None:
    """Run the daily health checks up to a date and show the open alerts."""
    spark = build_session()
    health_alerts = HealthAlerts(spark, options.root)
    thresholds = AlertThresholds(
        options.min_bad, options.open_percent, options.resolve_percent
    )
    health_alerts.check(
        _load_source(spark, options),
        options.first,
        options.last,
        _build_settings(options),
        thresholds,
    )
    _write_or_show(health_alerts.read().filter("resolved_on IS NULL"), options)


def live(options: Namespace) -> None:
    """Describe a live namespace's results, after replaying any given feeds through its jobs."""
    results = LiveResults(build_session(), options.root, options.namespace)
    if options.source or options.table:
        load_live_results(
            results, _load_source(results.spark, options), _build_settings(options)
        )
    if not results.names():
        raise UsageError(f"No result has been published in {options.root}")
    results.register()
    _write_or_show(describe_results(results), options)


def stream(options: Namespace) -> None:
    """Run a streaming job from its checkpoint, either until it catches up or indefinitely."""
    spark = build_session()
    job_class = STREAM_JOBS[options.job]
    source = _load_source(spark, options) if job_class.static_feeds else {}
    static_inputs = job_class.static_inputs(spark, source)
    job = _open_live_job(options, job_class, _build_settings(options), **static_inputs)
    stream_df = read_feed_stream(
        spark, options.inbox, job.feed, options.format, options.files_per_batch
    )
    job.start(stream_df, options.every).awaitTermination()
    # Publish even if no new batch arrived, because the as-of time has still advanced.
    job.publish()
    _write_or_show(job.read(), options)


def export(options: Namespace) -> None:
    """Show or export the result of a load or streaming job, even while it is running."""
    if options.name:
        _write_or_show(
            SavedTable(build_session(), f"{options.root}/{options.name}").read(),
            options,
        )
    else:
        _write_or_show(read_published(build_session(), options.root), options)


def expire(options: Namespace) -> None:
    """Drop old partitions from a saved table, leaving file deletion to the retention job."""
    table = SavedTable(build_session(), f"{options.root}/{options.name}")
    if table.state() is None:
        raise UsageError(f"There is no table {options.name} in {options.root}")
    expired_dates = {day for day in table.dates() if day and day < options.before}
    table.drop_dates(expired_dates)
    print(f"Expired {len(expired_dates)} partitions")


def _build_marts(options: Namespace) -> Marts:
    return Marts(build_session(), options.root, options.namespace, options.catalog)


def _open_live_job(
    options: Namespace, job_class: type[Job], *args: Any, **static_inputs: Any
) -> Job:
    spark = build_session()
    if not options.namespace:
        return job_class(spark, options.root, *args, **static_inputs)
    return LiveResults(spark, options.root, options.namespace).open(
        job_class, *args, **static_inputs
    )


def _load_source(spark: SparkSession, options: Namespace) -> Source:
    if not options.table:
        if not options.source:
            raise UsageError("Name the feeds with --source or --table")
        return options.source
    file_feeds = (
        select_feeds(spark, options.source, FEED_SCHEMAS) if options.source else {}
    )
    return {**file_feeds, **{feed: spark.table(table) for feed, table in options.table}}


def _build_settings(options: Namespace) -> Settings:
    names = ("lookback_days", "stale_days", "slow_ms", "active_states")
    thresholds = {name: getattr(options, name) for name in names}
    if options.as_of:
        return Settings(options.as_of, **thresholds)
    return Settings.default(**thresholds)


def _build_batch(options: Namespace) -> Batch:
    if not options.batch:
        raise UsageError(
            f"Loading {options.target} needs --batch, so that a retry counts once"
        )
    return Batch(options.batch)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=60)


def _print_results(results: list[WriteResult]) -> None:
    for result in results:
        print(
            f"{result.layer:7}{result.table_name:27}{result.row_count:>15,} {result.status}"
        )
