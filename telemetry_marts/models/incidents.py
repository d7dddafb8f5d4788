"""Detect platform-wide incidents and rank resources, configurations and errors as likely causes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize, union_by_name
from telemetry_marts.functions.rules import (
    FAILURE_STATUS,
    is_any_log_failure,
    run_failed,
    statement_failed,
)
from telemetry_marts.functions.text import error_signature
from telemetry_marts.functions.times import utc_hour
from telemetry_marts.functions.values import ColumnOrName, as_column, ratio, sum_columns
from telemetry_marts.operators.grouping import top_per_key
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.sources.events import (
    deduplicate_runs,
    deduplicate_statements,
    with_log_properties,
)
from telemetry_marts.sources.feeds import Source, read_feed

# A signal (runs, statements or a log category) alarms when its hourly failures reach both this lift
# over the baseline and this log-likelihood ratio; 4.5 is about three standard deviations.
ALARM_LIFT_THRESHOLD = 1.5
ALARM_SCORE_THRESHOLD = 4.5

# An hour belongs to an incident if at least this many signals are in alarm.
MIN_ALARMED_SIGNALS = 2

OVERALL_SIGNAL_LABEL = "all"


def incident_cause_ranking(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Find the hours in which failures spike across several signals, and rank likely causes.

    A candidate is one workspace, storage account, node type, runtime version, job, warehouse or
    error. Its ``expected_failures`` apply its share of failures in non-incident hours to the
    incident's failures, which controls for size and chronic flakiness. ``score`` is the Poisson
    log-likelihood ratio of its observed ``failures``, and ``explained_share`` is its excess failures
    as a fraction of the incident's total. Every candidate is scored, and the ``top``
    highest-scoring ones are returned per incident.
    """
    hourly_counts = materialize(_hourly_event_counts(spark, source))
    incident_hours = materialize(
        _incident_hours(
            hourly_counts.filter(F.col("dimension") == OVERALL_SIGNAL_LABEL)
        )
    )
    candidates = _candidate_causes(hourly_counts.filter("failures > 0"), incident_hours)

    excess_failures = F.col("failures") - F.col("expected_failures")
    scored = candidates.filter(excess_failures > 0).withColumns(
        {
            "explained_share": ratio(excess_failures, "incident_failures"),
            "score": _poisson_log_likelihood_ratio("failures", "expected_failures"),
        }
    )
    order = [F.desc("score"), "dimension", "cause"]
    return top_per_key(scored, ["incident_start"], order, top, "cause_rank").select(
        "incident_start",
        "incident_end",
        "incident_failures",
        "cause_rank",
        "dimension",
        "cause",
        "failures",
        "expected_failures",
        "explained_share",
        "score",
    )


def _hourly_event_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count events and failures per hour, signal and candidate cause."""

    def outcome_columns(failed: Column) -> tuple[Column, ...]:
        error = F.when(failed, error_signature("error_message")).alias("error")
        return utc_hour("start_time").alias("hour_start"), failed.alias("failed"), error

    runs = deduplicate_runs(
        read_feed(spark, source, "raw_job_history"), *outcome_columns(run_failed())
    )
    statements = deduplicate_statements(
        read_feed(spark, source, "raw_query_history"),
        "warehouse_id",
        *outcome_columns(statement_failed()),
    )
    log_causes = {
        "workspace": "resource_id",
        "storage_account": "storage_account",
        "node_type": "node_type_id",
        "runtime_version": "spark_version",
        "error": F.lower("reason"),
    }
    run_causes = {"job": "job_id", "error": "error"}
    statement_causes = {"warehouse": "warehouse_id", "error": "error"}
    return union_by_name(
        [
            _count_by_signal_and_cause(
                _log_events(spark, source), F.col("category"), log_causes
            ),
            _count_by_signal_and_cause(runs, F.lit("Runs"), run_causes),
            _count_by_signal_and_cause(
                statements, F.lit("Statements"), statement_causes
            ),
        ]
    )


def _log_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read log events, parsing payloads and joining cluster configs only for the few failed ones."""
    log = (
        read_feed(spark, source, "raw_diagnostics")
        .filter(F.col("category").isin(*FAILURE_STATUS))
        .withColumns(
            {"hour_start": utc_hour("time_generated"), "failed": is_any_log_failure()}
        )
    )
    failures = with_log_properties(
        log.filter("failed"), "cluster_id", "storage_account", "reason"
    )
    configs = read_feed(spark, source, "raw_clusters").select(
        "cluster_id", "node_type_id", "spark_version"
    )
    return union_by_name(
        [
            lookup_join(
                failures,
                configs,
                ["cluster_id"],
                spread_by="time_generated",
                how="left",
            ),
            log.filter("failed IS NOT TRUE").select("hour_start", "category", "failed"),
        ]
    )


def _count_by_signal_and_cause(
    events: DataFrame, signal: Column, causes: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Count all events toward their signal's hourly total, and failures toward their causes too."""
    overall_entry = [F.lit(OVERALL_SIGNAL_LABEL), F.lit(OVERALL_SIGNAL_LABEL)]
    cause_entries = [
        expr
        for dimension, cause in causes.items()
        for expr in (F.lit(dimension), as_column(cause).cast("string"))
    ]
    cause_map = F.when(
        F.col("failed"), F.create_map(*overall_entry, *cause_entries)
    ).otherwise(F.create_map(*overall_entry))
    return (
        events.filter("hour_start IS NOT NULL")
        .select(
            "hour_start",
            "failed",
            signal.alias("signal"),
            F.explode(cause_map).alias("dimension", "cause"),
        )
        .filter("cause != ''")
        .groupBy("hour_start", "signal", "dimension", "cause")
        .agg(F.count("*").alias("events"), F.count_if("failed").alias("failures"))
    )


def _incident_hours(signals: DataFrame) -> DataFrame:
    """Return one row per incident hour, with the incident's start, end and failure count.

    ``signals`` has one row per hour and signal, so its size depends only on the time range.
    """
    signal_window = Window.partitionBy("signal")
    baseline_rate = F.sum("failures").over(signal_window) / F.sum("events").over(
        signal_window
    )
    is_alarm = (F.col("failures") >= ALARM_LIFT_THRESHOLD * F.col("usual")) & (
        _poisson_log_likelihood_ratio("failures", "usual") >= ALARM_SCORE_THRESHOLD
    )
    return (
        signals.withColumn("usual", F.col("events") * baseline_rate)
        .groupBy("hour_start")
        .agg(F.count_if(is_alarm).alias("alarms"), *sum_columns("failures"))
        .filter(F.col("alarms") >= MIN_ALARMED_SIGNALS)
        # A single hour below the threshold does not end an incident.
        .groupBy(F.session_window("hour_start", "2 hours"))
        .agg(
            F.min("hour_start").alias("incident_start"),
            F.max("hour_start").alias("last_hour"),
            F.sum("failures").alias("incident_failures"),
        )
        .selectExpr(
            "explode(sequence(incident_start, last_hour, INTERVAL 1 HOUR)) AS hour_start",
            "incident_start",
            "last_hour + INTERVAL 1 HOUR AS incident_end",
            "incident_failures",
        )
    )


def _candidate_causes(hourly_counts: DataFrame, incident_hours: DataFrame) -> DataFrame:
    """Return each candidate's failures per incident and those expected from its baseline share."""
    incident_cols = ("incident_start", "incident_end", "incident_failures")
    failure_counts = materialize(
        lookup_join(
            hourly_counts, incident_hours, ["hour_start"], spread_by="cause", how="left"
        )
        .groupBy(*incident_cols, "signal", "dimension", "cause")
        .agg(*sum_columns("failures"))
        .withColumn(
            "calm_failures",
            F.expr("sum(if(incident_start IS NULL, failures, 0))").over(
                Window.partitionBy("signal", "dimension", "cause")
            ),
        )
        .filter("incident_start IS NOT NULL")
    )
    is_overall = F.col("dimension") == OVERALL_SIGNAL_LABEL
    # Add-one smoothing gives a small nonzero share to causes never seen outside incidents.
    scale_factors = failure_counts.filter(is_overall).selectExpr(
        "incident_start", "signal", "failures / (calm_failures + 1) AS scale"
    )
    return (
        lookup_join(
            failure_counts.filter(~is_overall),
            scale_factors,
            ["incident_start", "signal"],
            "cause",
        )
        .groupBy(*incident_cols, "dimension", "cause")
        .agg(
            *sum_columns("failures"),
            F.expr("sum((calm_failures + 1) * scale) AS expected_failures"),
        )
    )


def _poisson_log_likelihood_ratio(observed: str, expected: str) -> Column:
    """Return the Poisson log-likelihood ratio of observed vs. expected counts; null if either is 0."""
    return F.expr(
        f"{observed} * ln(try_divide({observed}, {expected})) - {observed} + {expected}"
    )
