"""Data quality reports: per-feed checks, volume anomalies and cross-feed reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.payloads import is_json_object
from telemetry_marts.functions.rules import is_late_arrival
from telemetry_marts.functions.times import DAY, WEEK, from_epoch_ms, utc_day
from telemetry_marts.functions.values import null_to_zero, sum_columns
from telemetry_marts.layers.bronze import flatten_runs
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts
from telemetry_marts.sources.feeds import Source, read_days, read_feed
from telemetry_marts.sources.schemas import EVENT_TIME_COLUMNS


def feed_quality_report(
    spark: SparkSession, source: Source, marts: Marts | None = None
) -> DataFrame:
    """Count duplicate keys, orphaned foreign keys and invalid values that would distort dashboards.

    The report is written to the bronze table ``feed_quality``. Scratch marts are used if ``marts``
    is not provided.
    """
    runs = read_feed(spark, source, "raw_job_runs")
    jobs = read_feed(spark, source, "raw_jobs")
    statements = read_feed(spark, source, "raw_query_history")
    warehouses = read_feed(spark, source, "raw_warehouses")
    diagnostics = read_feed(spark, source, "raw_diagnostics")
    run_checks = {
        "bad_start": from_epoch_ms("start_time").isNull() | (F.col("start_time") == 0),
        "ends_before_start": F.expr(
            "end_time < start_time AND 0 NOT IN (start_time, end_time)"
        ),
    }
    diagnostics_checks = {
        "no_time": F.isnull("time_generated"),
        "bad_payload": ~is_json_object("properties_s"),
        "late": is_late_arrival(),
    }
    results_by_feed = {
        "raw_job_runs": [
            _check_duplicate_keys(runs, "run_id"),
            _check_referential_integrity(
                "unknown_job", runs.select("job_id"), jobs.select("job_id")
            ),
            _check_rows(runs, run_checks),
        ],
        "raw_jobs": [
            _check_duplicate_keys(jobs, "job_id"),
            _check_rows(jobs, {"no_settings": F.isnull("settings")}),
        ],
        "raw_query_history": [
            _check_duplicate_keys(statements, "query_id"),
            _check_referential_integrity(
                "unknown_warehouse",
                statements.select("warehouse_id"),
                warehouses.select("id"),
            ),
            _check_rows(statements, {"bad_start": F.isnull("start_time")}),
        ],
        "raw_diagnostics": [_check_rows(diagnostics, diagnostics_checks)],
    }
    report = union_by_name(
        result_df.select(
            F.lit(feed).alias("feed"), "check_name", "failed_rows", "total_rows"
        )
        for feed, feed_results in results_by_feed.items()
        for result_df in feed_results
    )
    marts = marts or Marts.scratch(spark)
    marts.write("bronze", "feed_quality", report)
    return marts.read("bronze", "feed_quality")


def _check_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(is_invalid).alias(name) for name, is_invalid in checks.items()),
    )
    return counts.unpivot("total_rows", list(checks), "check_name", "failed_rows")


def _check_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return _summarize_check("repeated_key", df.groupBy(key).count(), F.col("count") - 1)


def _check_referential_integrity(
    check_name: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Count child rows whose non-null key is missing from the parent.

    Both DataFrames must have a single column. Keys are aggregated before the join to avoid skew.
    """
    parent_keys = parent_df.toDF("id").distinct().withColumn("listed", F.lit(True))
    key_counts = (
        child_df.toDF("id").groupBy("id").count().join(parent_keys, "id", "left")
    )
    return _summarize_check(
        check_name,
        key_counts,
        F.expr("if(id IS NOT NULL AND listed IS NULL, count, 0)"),
    )


def _summarize_check(
    check_name: str, key_counts: DataFrame, failures_per_key: Column
) -> DataFrame:
    return key_counts.agg(
        F.lit(check_name).alias("check_name"),
        null_to_zero(F.sum(failures_per_key)).alias("failed_rows"),
        null_to_zero(F.sum("count")).alias("total_rows"),
    )


def feed_volume_anomalies(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    factor: float = 2.0,
) -> DataFrame:
    """Compare daily row counts per event feed to a baseline to detect lost or duplicated extracts.

    A refresh only detects completely empty extracts. This report compares each complete day in the
    lookback window with the median of prior days of the same type (weekday or weekend), starting
    two weeks before the window. Empty days are excluded, so an outage never becomes the baseline.
    ``verdict`` is 'low', 'high', 'normal', 'empty' (no rows) or 'new' (no baseline yet).
    """
    settings = settings or Settings.default()
    report_start_date = settings.lookback_start.date()
    start_date = report_start_date - 2 * WEEK
    end_date = settings.as_of.date() - DAY
    all_dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    date_spine = spark.range(1, numPartitions=1).select(all_dates.alias("event_date"))

    def read_with_date_spine(feed: str) -> DataFrame:
        events = read_days(spark, source, feed, start_date, end_date).select(
            utc_day(EVENT_TIME_COLUMNS[feed]).alias("event_date"),
            F.lit(1).alias("row_count"),
        )
        return union_by_name([date_spine, events]).withColumn("feed", F.lit(feed))

    baseline_window = (
        Window.partitionBy("feed", F.weekday("event_date") >= 5)
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = F.expr("percentile(nullif(row_count, 0), 0.5)").over(baseline_window)
    verdict = (
        F.when(F.col("row_count") == 0, "empty")
        .when(F.isnull("usual_rows"), "new")
        .when(F.col("row_count") * factor < F.col("usual_rows"), "low")
        .when(F.col("row_count") > F.col("usual_rows") * factor, "high")
        .otherwise("normal")
    )
    return (
        union_by_name(map(read_with_date_spine, EVENT_TIME_COLUMNS))
        .groupBy("feed", "event_date")
        .agg(*sum_columns("row_count"))
        .withColumn("usual_rows", baseline)
        .withColumn("verdict", verdict)
        .filter(F.col("event_date") >= report_start_date)
    )


def run_source_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs that are missing from the listing or the history, or that differ between them.

    A run may appear in several states, so the maximum result and duration from each side are
    compared. Only the first matching ``finding`` is reported.
    """
    listing = flatten_runs(read_feed(spark, source, "raw_job_runs"))
    history = read_feed(spark, source, "raw_job_history")
    combined_runs = union_by_name(
        df.selectExpr(
            "run_id",
            f"true AS in_{side}",
            f"result_state AS {side}_result",
            f"duration_ms AS {side}_duration_ms",
        )
        for side, df in (("listing", listing), ("history", history))
    )
    finding = F.expr("""
        CASE WHEN in_history IS NULL THEN 'listing_only'
             WHEN in_listing IS NULL THEN 'history_only'
             WHEN listing_result IS DISTINCT FROM history_result THEN 'result_differs'
             WHEN listing_duration_ms IS DISTINCT FROM history_duration_ms THEN 'duration_differs'
        END
    """)
    return (
        combined_runs.groupBy("run_id")
        .agg(*(F.max(name).alias(name) for name in combined_runs.columns[1:]))
        .select(
            "run_id",
            finding.alias("finding"),
            "listing_result",
            "history_result",
            "listing_duration_ms",
            "history_duration_ms",
        )
        .filter("finding IS NOT NULL")
    )
