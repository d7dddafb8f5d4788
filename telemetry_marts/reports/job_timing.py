"""Job timing reports: missed schedules, limit breaches and duration regressions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize
from telemetry_marts.functions.cron import scheduled_times, with_schedule
from telemetry_marts.functions.rules import run_succeeded
from telemetry_marts.functions.times import (
    DAY,
    MINUTE,
    ms_to_unit,
    time_bucket_index,
    time_between,
    utc_day,
)
from telemetry_marts.functions.values import null_to_zero, ratio
from telemetry_marts.operators.intervals import concurrency_steps
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.operators.quantiles import (
    medians,
    percentile_rank,
    values_at_ranks,
)
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_runs
from telemetry_marts.sources.feeds import Source, read_feed, read_recent


def job_limit_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Check each defined job's runs against its timeout and concurrency limit.

    If a job has conflicting limits, the highest value is used. A timeout of 0 means no limit.
    A run that starts exactly when another ends does not overlap it.
    """
    history = read_feed(spark, source, "raw_job_history")
    limits = (
        read_feed(spark, source, "raw_jobs")
        .groupBy("job_id")
        .agg(
            F.max("settings.timeout_seconds").alias("timeout_seconds"),
            F.max("settings.max_concurrent_runs").alias("max_concurrent_runs"),
        )
    )
    # Compare whole seconds, because a very large timeout would overflow in milliseconds.
    over_timeout = F.expr(
        "timeout_seconds > 0 AND duration_ms div 1000 >= timeout_seconds"
    )
    run_counts = (
        lookup_join(
            deduplicate_runs(history, "duration_ms"),
            limits,
            ["job_id"],
            spread_by="run_id",
        )
        .groupBy(*limits.columns)
        .agg(
            F.count("*").alias("total_runs"),
            F.count_if(over_timeout).alias("runs_over_timeout"),
        )
    )
    peak_concurrency = (
        concurrency_steps(
            deduplicate_runs(history, "start_time", "end_time"), ["job_id"]
        )
        .groupBy("job_id")
        .agg(F.max("active").alias("peak_concurrent_runs"))
    )
    return (
        run_counts.join(peak_concurrency, "job_id", "left")
        .withColumn("peak_concurrent_runs", null_to_zero("peak_concurrent_runs"))
        .withColumn(
            "over_concurrency",
            F.expr("(peak_concurrent_runs > max_concurrent_runs) IS TRUE"),
        )
    )


def job_schedule_misses(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    grace: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count expected and missed runs for each unpaused schedule in the lookback window.

    A run is missed if no periodic run of the job starts within ``grace`` after the scheduled time.
    Only daily and weekly schedules are checked; others are reported as unsupported.
    """
    settings = settings or Settings.default()
    raw_schedules = read_feed(spark, source, "raw_jobs").select(
        "job_id", "settings.schedule.*"
    )
    unpaused = raw_schedules.filter(
        "cron IS NOT NULL AND pause_status IS DISTINCT FROM 'PAUSED'"
    )
    schedules = with_schedule(unpaused.select("job_id", "cron").distinct(), "cron")

    days = F.sequence(
        F.lit(settings.lookback_start.date()), F.lit(settings.as_of.date())
    )
    times_in_lookback = F.filter(
        scheduled_times(F.col("schedule"), days),
        lambda time: (time >= settings.lookback_start) & (time < settings.as_of),
    )
    expected_runs = schedules.select(
        "job_id",
        "cron",
        F.isnotnull("schedule").alias("supported"),
        F.explode_outer(times_in_lookback).alias("due_at"),
    ).withColumn("slot", time_bucket_index("due_at", grace))

    history = read_recent(spark, source, "raw_job_history", settings)
    actual_starts = _periodic_starts_by_slot(history, grace)
    is_on_time = (F.col("last_start") >= F.col("due_at")) | (
        time_between("due_at", "next_slot_first_start", grace) <= 1
    )
    missed_at = F.when(is_on_time, None).otherwise(F.col("due_at"))
    return (
        expected_runs.join(actual_starts, ["job_id", "slot"], "left")
        .groupBy("job_id", "cron", "supported")
        .agg(
            F.when(F.col("supported"), F.count("due_at")).alias("due_runs"),
            F.when(F.col("supported"), F.count(missed_at)).alias("missed_runs"),
            F.max(missed_at).alias("last_missed_at"),
        )
    )


def _periodic_starts_by_slot(history: DataFrame, grace: timedelta) -> DataFrame:
    """Return each job's last periodic start per slot and its first start in the next slot.

    Slots are time buckets of width ``grace``. These two timestamps are enough to check every
    scheduled time in the slot, which avoids a range join against runs.
    """
    periodic_runs = history.filter("trigger_type = 'PERIODIC'")
    start_slot = time_bucket_index("start_time", grace)
    return (
        periodic_runs.select("job_id", "start_time", start_slot.alias("own_slot"))
        .withColumn("slot", F.expr("explode(array(own_slot, own_slot - 1))"))
        .groupBy("job_id", "slot")
        .agg(
            F.expr("max(start_time) FILTER (WHERE own_slot = slot) AS last_start"),
            F.expr(
                "min(start_time) FILTER (WHERE own_slot > slot) AS next_slot_first_start"
            ),
        )
    )


def job_duration_anomalies(
    spark: SparkSession, source: Source, min_runs: int = 10, deviations: float = 5.0
) -> DataFrame:
    """Find successful runs that exceed their job's median duration by over ``deviations`` MADs.

    The median and median absolute deviation (MAD) are robust to outliers, unlike the mean and
    standard deviation.
    """
    runs = materialize(
        deduplicate_runs(_successful_runs_with_duration(spark, source), "duration_ms")
    )
    job_medians = medians(runs, ["job_id"], "duration_ms", "median_ms").filter(
        F.col("n") >= min_runs
    )
    runs_with_median = lookup_join(
        runs, materialize(job_medians.drop("n")), ["job_id"], spread_by="run_id"
    )

    excess_ms = F.col("duration_ms") - F.col("median_ms")
    abs_deviations = runs_with_median.select(
        "job_id", F.abs(excess_ms).alias("distance_ms")
    )
    job_mads = medians(abs_deviations, ["job_id"], "distance_ms", "mad_ms").drop("n")
    return (
        lookup_join(
            runs_with_median.filter(excess_ms > 0),
            job_mads,
            ["job_id"],
            spread_by="run_id",
        )
        .filter(excess_ms > F.col("mad_ms") * deviations)
        .withColumn("score", ratio(excess_ms, "mad_ms"))
    )


def job_duration_trend(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    min_days: int = 5,
) -> DataFrame:
    """Fit a linear regression to each job's successful run durations to detect slowdowns.

    ``minutes_per_day`` is the slope and ``minutes_at_clock`` is the fitted value at ``as_of``.
    Only jobs with successful runs on at least ``min_days`` distinct days are included.
    """
    settings = settings or Settings.default()
    runs = deduplicate_runs(
        _successful_runs_with_duration(spark, source).filter("start_time IS NOT NULL"),
        "start_time",
        "duration_ms",
    )
    minutes = ms_to_unit(MINUTE, "duration_ms")
    day_offset = time_between(F.lit(settings.as_of), "start_time", DAY)
    return (
        runs.groupBy("job_id")
        .agg(
            F.count("*").alias("run_count"),
            F.regr_slope(minutes, day_offset).alias("minutes_per_day"),
            F.regr_intercept(minutes, day_offset).alias("minutes_at_clock"),
            F.count_distinct(utc_day("start_time")).alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def overdue_job_runs(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    min_runs: int = 5,
    tolerance: float = 2.0,
) -> DataFrame:
    """Find unfinished runs that far exceed their baseline duration and are probably stuck.

    A run is overdue after ``tolerance`` times the p95 duration of its job's successful runs.
    These runs have no result or duration, so failure counts and averages miss them.

    ``basis`` is 'job', or 'platform' when the job has fewer than ``min_runs`` successes and the
    baseline falls back to all jobs' runs. Runs that cannot be evaluated are also included: those
    with no start time or no baseline (``basis`` is 'none').
    """
    settings = settings or Settings.default()
    history = read_feed(spark, source, "raw_job_history")
    unfinished = materialize(
        deduplicate_runs(
            history.filter("end_time IS NULL AND result_state IS NULL"), "start_time"
        )
    )
    successes = materialize(
        deduplicate_runs(_successful_runs_with_duration(spark, source), "duration_ms")
    )
    p95_rank = {"p95_ms": percentile_rank(95)}
    platform_p95 = values_at_ranks(successes, [], "duration_ms", p95_rank).first()
    baseline_runs = lookup_join(
        successes, unfinished.select("job_id").distinct(), ["job_id"], "run_id"
    )
    job_p95 = values_at_ranks(
        baseline_runs, ["job_id"], "duration_ms", p95_rank
    ).filter(F.col("n") >= min_runs)

    baseline_ms = F.coalesce("p95_ms", F.lit(platform_p95 and platform_p95.p95_ms))
    basis = F.when(F.isnotnull("p95_ms"), "job").otherwise(
        "platform" if platform_p95 else "none"
    )
    return (
        lookup_join(unfinished, job_p95, ["job_id"], "run_id", "left")
        .select(
            *unfinished.columns,
            time_between("start_time", F.lit(settings.as_of), MINUTE).alias(
                "elapsed_minutes"
            ),
            ms_to_unit(MINUTE, baseline_ms).alias("usual_minutes"),
            basis.alias("basis"),
        )
        .filter(
            ~(
                F.col("elapsed_minutes") <= F.col("usual_minutes") * tolerance
            ).eqNullSafe(True)
        )
    )


def _successful_runs_with_duration(spark: SparkSession, source: Source) -> DataFrame:
    history = read_feed(spark, source, "raw_job_history")
    return history.filter(run_succeeded()).filter("duration_ms > 0")
