"""Job reliability reports: failure rates, recovery times, error signatures and retry costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import run_failed, run_succeeded, statement_failed
from telemetry_marts.functions.text import error_signature
from telemetry_marts.functions.times import MINUTE, ms_to_unit, time_between, utc_day
from telemetry_marts.functions.values import count_equal, exact_sum, null_to_zero, ratio
from telemetry_marts.layers.bronze import flatten_runs
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.operators.ordered import find_streaks, time_bucket
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_runs, deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed


def job_failure_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily run and failure counts per job, with a rolling seven-day failure rate.

    The window spans calendar days, but days with no runs are omitted from the output. Totals
    include all runs, regardless of result state.
    """
    history = read_feed(spark, source, "raw_job_history").filter(
        "start_time IS NOT NULL"
    )
    runs = deduplicate_runs(
        history, utc_day("start_time").alias("run_date"), run_failed().alias("failed")
    )
    daily = runs.groupBy("job_id", "run_date").agg(
        F.count("*").alias("total_runs"), F.count_if("failed").alias("failed_runs")
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of run count.
    window_7d = (
        Window.partitionBy("job_id")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "runs_7d": F.sum("total_runs").over(window_7d),
            "failed_7d": F.sum("failed_runs").over(window_7d),
        }
    ).withColumn("failure_rate_7d", ratio("failed_7d", "runs_7d"))


def job_failure_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find each job's streaks of consecutive failures and the time until its next success.

    Cancelled, timed-out and unfinished runs neither extend nor end a streak.
    """
    history = read_feed(spark, source, "raw_job_history").filter(
        "start_time IS NOT NULL"
    )
    runs = deduplicate_runs(
        history.filter(run_failed() | run_succeeded()),
        "start_time",
        run_failed().alias("failed"),
    )
    bucket = time_bucket(runs, "start_time")
    episodes = find_streaks(
        runs, ["job_id"], ["start_time", "run_id"], bucket, F.col("failed")
    )
    return episodes.selectExpr(
        "job_id",
        "first.run_id AS first_run_id",
        "length AS failed_runs",
        "first.start_time AS first_failed_at",
        "last.start_time AS last_failed_at",
        "ended_by.start_time AS recovered_at",
    ).withColumn(
        "minutes_to_recover", time_between("first_failed_at", "recovered_at", MINUTE)
    )


def jobs_without_recent_success(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return defined jobs with no success since the staleness cutoff, even if they never ran.

    The jobs tab is built from runs, so it cannot show a job that has stopped running. ``reason``
    is one of 'never_ran', 'not_running' or 'not_succeeding'. Paused jobs are included.
    """
    settings = settings or Settings.default()
    jobs = read_feed(spark, source, "raw_jobs").groupBy("job_id")
    history = read_feed(spark, source, "raw_job_history").filter(
        "start_time IS NOT NULL"
    )
    activity = (
        deduplicate_runs(history, "start_time", run_succeeded().alias("succeeded"))
        .groupBy("job_id")
        .agg(
            F.count_if(F.col("start_time") >= settings.stale_before).alias(
                "recent_runs"
            ),
            F.max("start_time").alias("last_run_at"),
            F.expr("max(start_time) FILTER (WHERE succeeded) AS last_success_at"),
        )
    )
    reason = (
        F.when(F.isnull("last_run_at"), "never_ran")
        .when(F.col("recent_runs") == 0, "not_running")
        .otherwise("not_succeeding")
    )
    return (
        jobs.agg(F.max("settings.name").alias("name"))
        .join(activity, "job_id", "left")
        .filter(
            F.isnull("last_success_at")
            | (F.col("last_success_at") < settings.stale_before)
        )
        .select(
            "job_id",
            "name",
            reason.alias("reason"),
            null_to_zero("recent_runs").alias("recent_runs"),
            "last_run_at",
            "last_success_at",
        )
    )


def job_retry_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retry counts, successful retries and retry share of run time for each retried job.

    Runs from the run listing are not deduplicated, so the totals reconcile with the jobs tab.
    """
    runs = flatten_runs(read_feed(spark, source, "raw_job_runs"))
    is_retry = F.col("attempt_number") > 0
    retry_ms = null_to_zero(exact_sum(F.when(is_retry, F.col("duration_ms"))))
    return (
        runs.groupBy("job_id")
        .agg(
            F.count("*").alias("total_runs"),
            F.count_if(is_retry).alias("retry_runs"),
            F.count_if(is_retry & run_succeeded()).alias("successful_retries"),
            F.max("attempt_number").alias("max_attempt"),
            ms_to_unit(MINUTE, retry_ms.cast("double")).alias("retry_minutes"),
            ratio(retry_ms, exact_sum("duration_ms")).alias("retry_time_share"),
        )
        .filter("retry_runs > 0")
    )


def failure_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Group failed runs and statements by error message, ignoring numbers and quoted values.

    Failed runs with no message are grouped under an empty signature.
    """
    failure_columns = (
        "start_time",
        error_signature("error_message").alias("signature"),
    )
    runs = read_feed(spark, source, "raw_job_history").filter(run_failed())
    statements = read_feed(spark, source, "raw_query_history").filter(
        statement_failed()
    )
    failures = union_by_name(
        [
            deduplicate_runs(runs, *failure_columns),
            deduplicate_statements(statements, *failure_columns),
        ]
    )
    return failures.groupBy("signature").agg(
        F.count("run_id").alias("failed_runs"),
        F.count("query_id").alias("failed_queries"),
        F.count_distinct("job_id").alias("affected_jobs"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )


def dlt_update_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each DLT pipeline's latest update results and its cluster state.

    Update lists are unordered and contain duplicates, so the last update is chosen by creation
    time.
    """
    updates = (
        read_feed(spark, source, "raw_dlt_definitions")
        .selectExpr(
            "pipeline_id", "cluster_id", "explode_outer(latest_updates) AS entry"
        )
        .distinct()
    )
    latest_update = F.max(
        F.struct("entry.creation_time", "entry.update_id", "entry.state")
    )
    pipelines = updates.groupBy("pipeline_id", "cluster_id").agg(
        F.count("entry").alias("update_count"),
        count_equal("entry.state", "FAILED").alias("failed_updates"),
        latest_update["update_id"].alias("last_update_id"),
        latest_update["state"].alias("last_update_state"),
    )
    clusters = read_feed(spark, source, "raw_clusters")
    cluster_states = clusters.selectExpr("cluster_id", "state AS cluster_state")
    enriched = lookup_join(
        pipelines, cluster_states, ["cluster_id"], spread_by="pipeline_id", how="left"
    )
    return enriched.select(*pipelines.columns, "cluster_state")
