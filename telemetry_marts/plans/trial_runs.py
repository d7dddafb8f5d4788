"""Dry-run refreshes in scratch marts, to preview feeds or settings without modifying live tables.

Each function runs the same code as the scheduled jobs and returns a summary for operators.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from telemetry_marts.errors import RefreshStopped
from telemetry_marts.layers import dashboards
from telemetry_marts.plans import summaries
from telemetry_marts.plans.refresh import Refresh, resume_full_refresh, run_full_refresh
from telemetry_marts.plans.tables import BRONZE, SILVER, get_input_tables
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts
from telemetry_marts.sources.feeds import Source, select_feeds


def refresh_bronze(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Refresh the bronze layer and report the rows written per table."""
    settings = settings or Settings.default()
    results = Refresh(Marts.scratch(spark), settings).bronze(source)
    return summaries.write_report(spark, results)


def refresh_silver(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Materialize the bronze inputs, refresh silver and report total and flagged row counts."""
    settings = settings or Settings.default()
    refresh = Refresh(Marts.scratch(spark), settings)
    refresh.from_feeds(source, get_input_tables(SILVER))
    refresh.silver()
    return summaries.silver_summary(refresh.marts, settings)


def refresh_gold(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Materialize the silver inputs, refresh gold and report row counts and key metrics."""
    settings = settings or Settings.default()
    refresh = Refresh(Marts.scratch(spark), settings)
    refresh.from_feeds(source, SILVER)
    refresh.gold()
    return summaries.gold_summary(refresh.marts)


def refresh_all_layers(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Run a full refresh and return the platform's overview metrics."""
    settings = settings or Settings.default()
    marts = Marts.scratch(spark)
    run_full_refresh(marts, source, settings)
    return dashboards.overview_tab(marts)


def refresh_source_group(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    group: str = "system",
) -> DataFrame:
    """Load the previous day's snapshots, refresh one source group and report snapshot freshness."""
    settings = settings or Settings.default()
    marts = Marts.scratch(spark)
    Refresh(marts, settings.days_earlier(1)).bronze(source, ("api", "system"))
    Refresh(marts, settings).bronze(source, (group,))
    return summaries.bronze_freshness(marts)


def refresh_without_log_source(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Run a full refresh without the diagnostics log and return the infrastructure metrics."""
    settings = settings or Settings.default()
    feeds = [
        feed for table in BRONZE if table.source_group != "log" for feed in table.inputs
    ]
    marts = Marts.scratch(spark)
    run_full_refresh(marts, select_feeds(spark, source, feeds), settings)
    return dashboards.infrastructure_tab(marts)


def refresh_resume_after_stop(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    stop_after: str = "infra_health",
) -> DataFrame:
    """Stop a full refresh between writes, resume it and report which attempt wrote each table."""
    settings = settings or Settings.default()
    marts = Marts.scratch(spark)
    with suppress(RefreshStopped):
        run_full_refresh(marts, source, settings, stop_after)
    reopened_marts = Marts(spark, str(marts.root), marts.namespace)
    resume_full_refresh(reopened_marts, source)
    return summaries.refresh_progress(reopened_marts)
