"""Predict a run's failure probability using only the data available when it started."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize, union_by_name
from telemetry_marts.functions.rules import run_failed, run_succeeded
from telemetry_marts.functions.times import time_bucket_index
from telemetry_marts.functions.values import flag, sum_columns
from telemetry_marts.models.linear import LinearModel, fit_logistic_regression
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.operators.ordered import running_totals, time_bucket
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_runs
from telemetry_marts.sources.feeds import Source, read_feed

# The platform failure rate is computed from runs that ended in the last few complete time buckets.
PLATFORM_BUCKET_WIDTH = timedelta(minutes=10)
PLATFORM_LOOKBACK_BUCKETS = 4

# Pseudocount used to smooth small-sample failure rates toward the overall rate.
PRIOR_RUNS = 8

# Features are rounded to this step, which bounds the number of distinct training examples.
LOG_ODDS_STEP = 0.125

# Keeps probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 12.0


def run_failure_risk(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    scored_days: int = 7,
) -> DataFrame:
    """Predict the failure probability of runs in the last ``scored_days``, training on earlier runs.

    The logistic regression uses the job's historical failure rate, its latest result, the trigger
    type, and the platform-wide failure rate just before the run started.
    """
    settings = settings or Settings.default()
    history = read_feed(spark, source, "raw_job_history").filter(
        "start_time IS NOT NULL"
    )
    # An end before the start is a clock error; it must not leak a run's label into its own features.
    known_at = F.when(F.isnotnull("end_time"), F.greatest("start_time", "end_time"))
    runs = materialize(
        deduplicate_runs(
            history.filter(run_failed() | run_succeeded()),
            "start_time",
            "trigger_type",
            known_at.alias("known_at"),
            flag(run_failed()).alias("is_failed"),
        )
    )
    is_training = F.col("start_time") < settings.days_earlier(scored_days).as_of
    training_count, failure_count = (
        runs.filter(is_training).agg(F.count("*"), *sum_columns("is_failed")).first()
    )
    overall_rate = (failure_count + 1) / (training_count + 2)

    features = _build_features(overall_rate)
    feature_df = materialize(
        _with_platform_history(_with_job_history(runs), runs)
        .withColumns(features)
        .select("job_id", "run_id", "start_time", "is_failed", *features)
    )
    if 0 < failure_count < training_count:
        model = fit_logistic_regression(
            feature_df.filter(is_training), list(features), "is_failed"
        )
    else:
        model = LinearModel(math.log(overall_rate / (1 - overall_rate)))

    log_odds = F.greatest(
        F.least(model.column(), F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
    )
    return feature_df.filter(~is_training).select(
        "job_id",
        "run_id",
        "is_failed",
        (1 / (1 + F.exp(-log_odds))).alias("failure_probability"),
    )


def _with_job_history(runs: DataFrame) -> DataFrame:
    """Add the job's completed run count, failure count and latest result before each run's start."""
    # Pack the result into the lowest bit below the timestamp, so the maximum is the latest result.
    end_events = runs.filter("known_at IS NOT NULL").selectExpr(
        "job_id",
        "known_at AS instant",
        "1 AS ended",
        "is_failed AS failed",
        "2 * unix_micros(known_at) + is_failed AS latest",
    )
    # At equal timestamps, start events sort before end events.
    timeline = union_by_name(
        [runs.withColumn("instant", F.col("start_time")), end_events]
    ).withColumn("turn", F.expr("2 * unix_micros(instant) + coalesce(ended, 0)"))
    bucket = time_bucket(timeline, "instant")
    job_stats = running_totals(
        timeline, ["job_id"], "turn", bucket, ["ended", "failed"], ["latest"]
    )
    return job_stats.filter("ended IS NULL").selectExpr(
        *runs.columns,
        "ended_before AS job_runs",
        "failed_before AS job_failures",
        "pmod(latest_before, 2) = 1 AS last_run_failed",
    )


def _with_platform_history(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add platform-wide run and failure counts for the lookback window before each run's start."""
    platform_stats = (
        runs.groupBy(
            time_bucket_index("known_at", PLATFORM_BUCKET_WIDTH).alias("end_slot")
        )
        .agg(
            F.count("*").alias("platform_runs"),
            F.sum("is_failed").alias("platform_failures"),
        )
        .withColumn(
            "slot",
            F.expr(
                f"explode(sequence(end_slot + 1, end_slot + {PLATFORM_LOOKBACK_BUCKETS}))"
            ),
        )
        .groupBy("slot")
        .agg(*sum_columns("platform_runs", "platform_failures"))
    )
    bucketed = df.withColumn(
        "slot", time_bucket_index("start_time", PLATFORM_BUCKET_WIDTH)
    )
    joined = lookup_join(
        bucketed, materialize(platform_stats), ["slot"], spread_by="run_id", how="left"
    )
    return joined.fillna(0, ["platform_runs", "platform_failures"])


def _build_features(overall_rate: float) -> dict[str, Column]:
    def smoothed_log_odds(failures_col: str, runs_col: str) -> Column:
        rate = (F.col(failures_col) + PRIOR_RUNS * overall_rate) / (
            F.col(runs_col) + PRIOR_RUNS
        )
        return F.rint(F.log(rate / (1 - rate)) / LOG_ODDS_STEP) * LOG_ODDS_STEP

    job_log_odds = smoothed_log_odds("job_failures", "job_runs")
    is_retry = flag(F.col("trigger_type") == "RETRY")
    return {
        "job_odds": job_log_odds,
        "platform_odds": smoothed_log_odds("platform_failures", "platform_runs"),
        "after_failure": flag(F.col("last_run_failed")),
        "is_periodic": flag(F.col("trigger_type") == "PERIODIC"),
        "is_retry": is_retry,
        "retry_job_odds": is_retry * job_log_odds,
    }
