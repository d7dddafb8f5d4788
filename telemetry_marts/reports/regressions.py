"""Reports that detect performance and reliability regressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import run_failed, run_succeeded, statement_failed
from telemetry_marts.functions.times import utc_day
from telemetry_marts.functions.values import null_to_zero, ratio
from telemetry_marts.operators.grouping import top_per_key
from telemetry_marts.operators.quantiles import percentile_rank, values_at_ranks
from telemetry_marts.reports.warehouses import aggregate_by_query_shape
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_runs, storage_events
from telemetry_marts.sources.feeds import Source, read_feed, read_lookback

# A regression requires both this slowdown ratio and an increase of this many standard errors.
REGRESSED_SLOWDOWN = 1.5
REGRESSED_ERRORS = 3

# Log-likelihood ratio threshold; about 1% of jobs with a constant failure rate reach it by chance.
SIGNIFICANT_SHIFT = 6.0


def query_shape_regressions(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    recent_days: int = 7,
    min_queries: int = 3,
) -> DataFrame:
    """Compare each query shape's typical recent duration with the rest of the lookback window.

    Durations are compared on a log scale, so a single outlier is not flagged as a regression. Only
    successful statements are included, and a shape needs at least ``min_queries`` in each period.
    """
    settings = settings or Settings.default()
    history = read_lookback(spark, source, "raw_query_history", settings)
    valid_statements = history.filter(~statement_failed()).filter("duration_ms >= 0")
    measures = F.log1p("duration_ms").alias("log_ms"), _period(
        "start_time", settings, recent_days
    )
    aggregates = _aggregates_per_period(
        queries="count(*)", mean="avg(log_ms)", variance="var_samp(log_ms)"
    )
    log_ratio = F.col("recent_mean") - F.col("earlier_mean")
    std_error = F.expr(
        "sqrt(recent_variance / recent_queries + earlier_variance / earlier_queries)"
    )
    regressed = (F.exp(log_ratio) >= REGRESSED_SLOWDOWN) & (
        log_ratio >= REGRESSED_ERRORS * std_error
    )
    return (
        aggregate_by_query_shape(valid_statements, measures, *aggregates)
        .filter(F.least("earlier_queries", "recent_queries") >= min_queries)
        .select(
            "shape",
            "earlier_queries",
            "recent_queries",
            F.expm1("earlier_mean").alias("earlier_typical_ms"),
            F.expm1("recent_mean").alias("recent_typical_ms"),
            F.exp(log_ratio).alias("slowdown"),
            regressed.alias("regressed"),
        )
    )


def storage_latency_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    recent_days: int = 7,
) -> DataFrame:
    """Compare recent and earlier p95 latency per storage account and operation.

    Storage latency often rises before a failure, which connection error counts do not reveal.
    """
    settings = settings or Settings.default()
    diagnostics = read_lookback(spark, source, "raw_diagnostics", settings)
    keys = ("storage_account", "operation")
    calls = storage_events(diagnostics, "operation", "latency_ms").select(
        *keys,
        _period("time_generated", settings, recent_days),
        F.col("latency_ms").try_cast("bigint").alias("latency_ms"),
    )
    valid_calls = calls.filter("storage_account != '' AND latency_ms >= 0")
    return (
        values_at_ranks(
            valid_calls, [*keys, "period"], "latency_ms", {"p95": percentile_rank(95)}
        )
        .groupBy(*keys)
        .agg(*_aggregates_per_period(calls="sum(n)", p95_ms="max(p95)"))
        .fillna(0, ["earlier_calls", "recent_calls"])
        .withColumn("slowdown", ratio("recent_p95_ms", "earlier_p95_ms"))
    )


def _period(time_column: str, settings: Settings, recent_days: int) -> Column:
    is_recent = F.col(time_column) >= settings.days_earlier(recent_days).as_of
    return F.when(is_recent, "recent").otherwise("earlier").alias("period")


def _aggregates_per_period(**aggregates: str) -> list[Column]:
    return [
        F.expr(f"{aggregate} FILTER (WHERE period = '{period}') AS {period}_{name}")
        for name, aggregate in aggregates.items()
        for period in ("earlier", "recent")
    ]


def job_failure_rate_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most likely change point in each job's failure rate, for root cause analysis.

    Every day with runs is a candidate start date for a new rate. ``score`` is the log-likelihood
    ratio of a two-rate model to a single-rate model, and the highest-scoring day is returned. Jobs
    with a constant failure rate are excluded.
    """
    history = read_feed(spark, source, "raw_job_history").filter(
        "start_time IS NOT NULL"
    )
    runs = deduplicate_runs(
        history.filter(run_failed() | run_succeeded()),
        utc_day("start_time").alias("shift_date"),
        run_failed().alias("failed"),
    )
    daily_df = runs.groupBy("job_id", "shift_date").agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failures")
    )
    job_window = Window.partitionBy("job_id")
    prior_days_window = job_window.orderBy("shift_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    for name in ("runs", "failures"):
        total, before = (
            F.sum(name).over(window) for window in (job_window, prior_days_window)
        )
        daily_df = daily_df.withColumns(
            {
                f"{name}_in_all": total,
                f"{name}_before": before,
                f"{name}_since": total - before,
            }
        )
    score = (
        _log_likelihood("before") + _log_likelihood("since") - _log_likelihood("in_all")
    )
    # Round away floating-point noise so that ties are broken by the earliest date.
    candidates = daily_df.withColumn("score", F.round(score, 6)).filter(
        "runs_before > 0 AND score > 0"
    )
    return top_per_key(
        candidates, ["job_id"], [F.desc("score"), "shift_date"], 1, "rank"
    ).select(
        "job_id",
        "shift_date",
        "runs_before",
        "runs_since",
        ratio("failures_before", "runs_before").alias("failure_rate_before"),
        ratio("failures_since", "runs_since").alias("failure_rate_since"),
        "score",
        (F.col("score") >= SIGNIFICANT_SHIFT).alias("significant"),
    )


def _log_likelihood(segment: str) -> Column:
    """Return the Bernoulli log-likelihood of a segment's runs at its observed failure rate.

    An outcome that never occurs contributes 0.
    """
    runs = F.col(f"runs_{segment}")
    failures = F.col(f"failures_{segment}")
    return sum(
        null_to_zero(count * F.log(count / runs))
        for count in (failures, runs - failures)
    )
