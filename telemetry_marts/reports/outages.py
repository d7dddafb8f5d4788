"""Availability reports: workspace outages, error budgets and an hourly failure timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import (
    is_any_log_failure,
    in_category,
    is_slow,
    log_failure,
    run_failed,
    statement_failed,
)
from telemetry_marts.functions.times import DAY, MINUTE, time_between, utc_hour
from telemetry_marts.functions.values import ratio, sum_columns
from telemetry_marts.layers.bronze import aggregate_uptime_counts
from telemetry_marts.operators.intervals import hours_between
from telemetry_marts.operators.ordered import running_totals, find_streaks, time_bucket
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_runs, deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed, read_lookback


def workspace_outage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Find workspace outages and count the cluster and storage failures during each one.

    An outage lasts from a failed availability check until the next passing check. Each check is
    annotated with the number of failures at or after its timestamp. An outage's failure count is
    the value at its start minus the value at its end, which avoids a range join.
    """
    log = read_feed(spark, source, "raw_diagnostics").drop("time_received")
    log = log.filter("resource_id IS NOT NULL AND time_generated IS NOT NULL")
    events = union_by_name(
        [
            log.filter(in_category("Workspace")),
            log.filter(log_failure("Clusters") | log_failure("Storage")).distinct(),
        ]
    )
    event_counts = events.groupBy("resource_id", "time_generated").agg(
        F.count_if(in_category("Workspace")).alias("checks"),
        F.count_if(log_failure("Workspace")).alias("down"),
        F.count_if(in_category("Clusters")).alias("cluster_failures"),
        F.count_if(in_category("Storage")).alias("storage_failures"),
    )
    failure_columns = ("cluster_failures", "storage_failures")
    keys = ["resource_id"]
    bucket = time_bucket(event_counts, "time_generated")
    checks = (
        running_totals(
            event_counts, keys, "time_generated", bucket, sums=failure_columns
        )
        .filter("checks > 0")
        .withColumns(
            {name: F.expr(f"{name}_in_all - {name}_before") for name in failure_columns}
        )
    )
    outages = find_streaks(
        checks, keys, ["time_generated", *failure_columns], bucket, F.col("down") > 0
    )
    start = F.col("first.time_generated")
    end = F.col("ended_by.time_generated")
    return outages.select(
        "resource_id",
        start.alias("outage_start"),
        end.alias("outage_end"),
        F.col("length").alias("down_checks"),
        time_between(start, end, MINUTE).alias("outage_minutes"),
        *(
            F.expr(f"first.{name} - coalesce(ended_by.{name}, 0) AS {name}")
            for name in failure_columns
        ),
    )


def workspace_error_budget(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    allowed_downtime: float = 0.01,
) -> DataFrame:
    """Compute each workspace's error budget consumption and current burn rate.

    ``budget_used`` is the fraction of failed checks in the lookback window divided by
    ``allowed_downtime``; ``burn_rate`` is the same ratio for the last day. The status is
    'exhausted' if ``budget_used`` exceeds 1, or 'burning' if only ``burn_rate`` does.
    """
    settings = settings or Settings.default()
    log = read_lookback(spark, source, "raw_diagnostics", settings)
    is_last_day = (F.col("time_generated") >= settings.as_of - DAY).alias("last_day")
    downtime_share = ratio(F.sum("downtime_events"), F.sum("uptime_checks"))
    last_day_share = F.max(
        F.when(F.col("last_day"), ratio("downtime_events", "uptime_checks"))
    )
    status = (
        F.when(F.col("budget_used") > 1, "exhausted")
        .when(F.col("burn_rate") > 1, "burning")
        .otherwise("healthy")
    )
    return (
        aggregate_uptime_counts(log, "resource_id", is_last_day)
        .groupBy("resource_id")
        .agg(
            *sum_columns("uptime_checks", "downtime_events"),
            (downtime_share / allowed_downtime).alias("budget_used"),
            (last_day_share / allowed_downtime).alias("burn_rate"),
        )
        .withColumn("status", status)
    )


def platform_health_hourly(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Count job, query and infrastructure failures for every hour of the lookback window.

    Runs and statements are deduplicated and bucketed by start hour. Log rows are counted the same
    way as in the rollups.
    """
    settings = settings or Settings.default()

    def read_with_hour_start(feed: str, time_column: str) -> DataFrame:
        df = read_lookback(spark, source, feed, settings)
        return df.withColumn("hour_start", utc_hour(time_column))

    runs = deduplicate_runs(
        read_with_hour_start("raw_job_history", "start_time"),
        "hour_start",
        run_failed().alias("failed"),
    )
    statements = deduplicate_statements(
        read_with_hour_start("raw_query_history", "start_time"),
        "hour_start",
        is_slow(settings).alias("slow"),
        statement_failed().alias("failed"),
    )
    log = read_with_hour_start("raw_diagnostics", "time_generated").filter(
        is_any_log_failure()
    )
    hour_spine = F.explode(hours_between(settings.lookback_start, settings.as_of))
    timeline = union_by_name(
        [
            spark.range(1, numPartitions=1).select(hour_spine.alias("hour_start")),
            runs.groupBy("hour_start").agg(
                F.count("*").alias("total_runs"),
                F.count_if("failed").alias("failed_runs"),
            ),
            statements.groupBy("hour_start").agg(
                F.count("*").alias("query_count"),
                F.count_if("slow").alias("slow_query_count"),
                F.count_if("failed").alias("failed_queries"),
            ),
            log.groupBy("hour_start").agg(
                F.count_if(in_category("Clusters")).alias("startup_failures"),
                F.count_if(in_category("Storage")).alias("connectivity_errors"),
                F.count_if(in_category("Workspace")).alias("downtime_events"),
            ),
        ]
    )
    return timeline.groupBy("hour_start").agg(*sum_columns(*timeline.columns[1:]))
