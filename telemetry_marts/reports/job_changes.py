"""Impact of job settings changes on run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize
from telemetry_marts.functions.rules import run_failed
from telemetry_marts.functions.times import MINUTE, ms_to_unit
from telemetry_marts.functions.values import exact_sum, flag, ratio
from telemetry_marts.incremental.poll_history import JOB_SETTINGS
from telemetry_marts.operators.ordered import as_of_join
from telemetry_marts.sources.events import deduplicate_runs
from telemetry_marts.sources.feeds import Source, read_feed


def job_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare failure rate and mean duration before and after each job settings change.

    A change is any poll whose settings differ from the job's previous poll, including reverts.
    Each run is attributed to the version in effect at its start time. Runs that started before the
    job's first poll are excluded.
    """
    versions = materialize(
        _detect_job_versions(read_feed(spark, source, "raw_job_polls"))
    )
    runs = deduplicate_runs(
        read_feed(spark, source, "raw_job_history"),
        F.col("start_time").alias("time"),
        "duration_ms",
        flag(run_failed()).alias("failed"),
    )
    version_starts = versions.selectExpr("job_id", "changed_at AS time", "changed_at")
    aggregates = {
        "runs": F.count("*"),
        "failure_rate": F.avg("failed"),
        "avg_minutes": ms_to_unit(
            MINUTE, ratio(exact_sum("duration_ms"), F.count("duration_ms"))
        ),
    }
    version_metrics = (
        as_of_join(runs, version_starts, ["job_id"], "time", "changed_at")
        .groupBy("job_id", "changed_at")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    version_window = Window.partitionBy("job_id").orderBy("changed_at")
    comparison_columns = []
    for name in aggregates:
        comparison_columns.append(
            F.lag(name).over(version_window).alias(f"{name}_before")
        )
        comparison_columns.append(F.col(name).alias(f"{name}_after"))
    return (
        versions.join(version_metrics, ["job_id", "changed_at"], "left")
        .fillna(0, "runs")
        .select("job_id", "changed_at", "changed_fields", *comparison_columns)
        .filter("changed_fields IS NOT NULL")
    )


def _detect_job_versions(polls: DataFrame) -> DataFrame:
    """Return the polls that start a new version, with null ``changed_fields`` for a job's first.

    After deduplication a job has one row per poll, so the number of polls bounds the size of its
    window partition.
    """
    flattened = polls.select("job_id", "polled_at", "settings.*", "settings.schedule.*")
    poll_window = Window.partitionBy("job_id").orderBy("polled_at")
    field_diffs = (
        F.when(~F.lag(name).over(poll_window).eqNullSafe(F.col(name)), name)
        for name in JOB_SETTINGS
    )
    changed_fields = F.when(
        F.row_number().over(poll_window) > 1, F.concat_ws(",", *field_diffs)
    )
    return (
        flattened.select("job_id", "polled_at", *JOB_SETTINGS)
        .distinct()
        .select(
            "job_id",
            F.col("polled_at").alias("changed_at"),
            changed_fields.alias("changed_fields"),
        )
        .filter("changed_fields IS DISTINCT FROM ''")
    )
