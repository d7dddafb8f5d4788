"""Forecast each warehouse's hourly statement count for capacity planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize, union_by_name
from telemetry_marts.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    time_between,
    utc_day,
    utc_hour,
)
from telemetry_marts.functions.values import null_to_zero, sum_columns
from telemetry_marts.operators.intervals import hours_between
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed

# 24 weekday hours followed by 24 weekend hours.
NUM_HOUR_BUCKETS = 48

# Half-life of the exponential decay used to weight historical observations.
HALF_LIFE_DAYS = 28

# Smoothing prior: a warehouse's own seasonality has the same weight as the platform's when its
# expected statement count in an hour bucket reaches this value.
PRIOR_STATEMENTS = 100


def warehouse_load_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast the last ``forecast_days`` from earlier history, and include the actual counts.

    The baseline is the warehouse's historical share of the platform's mean load in each hour
    bucket. It is adjusted for the warehouse's own seasonality, which carries more weight the more
    history the warehouse has.
    """
    settings = settings or Settings.default()
    cutoff = settings.days_earlier(forecast_days).as_of.replace(
        minute=0, second=0, microsecond=0
    )
    history = read_feed(spark, source, "raw_query_history").filter(
        "warehouse_id IS NOT NULL"
    )
    statements = deduplicate_statements(
        history.filter(F.col("start_time") < settings.as_of),
        "warehouse_id",
        utc_hour("start_time").alias("hour_start"),
    )
    hourly_counts = materialize(
        statements.groupBy("warehouse_id", "hour_start").count()
    )
    training = hourly_counts.filter(F.col("hour_start") < cutoff).withColumns(
        {"kind": _hour_bucket(), "load": F.col("count") * _recency_weight(cutoff)}
    )
    platform_rates, platform_loads = _platform_profile(training, cutoff)

    bucket = _hour_bucket()
    share = F.col("total_load") / (sum(platform_loads) or 1.0)
    seasonal_factor = (null_to_zero(F.col("loads")[bucket]) + PRIOR_STATEMENTS) / (
        share * _double_array(platform_loads)[bucket] + PRIOR_STATEMENTS
    )
    forecast = (
        training.groupBy("warehouse_id", "kind")
        .agg(*sum_columns("load"))
        .groupBy("warehouse_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "load"))).alias("loads"),
            F.sum("load").alias("total_load"),
        )
        .withColumn("hour_start", F.explode(hours_between(cutoff, settings.as_of)))
        .withColumn(
            "forecast_queries",
            share * _double_array(platform_rates)[bucket] * seasonal_factor,
        )
    )
    actual = hourly_counts.filter(F.col("hour_start") >= cutoff)
    return forecast.join(actual, ["warehouse_id", "hour_start"], "left").select(
        "warehouse_id",
        "hour_start",
        null_to_zero("count").alias("actual_queries"),
        "forecast_queries",
    )


def _platform_profile(
    training: DataFrame, cutoff: datetime
) -> tuple[list[float], list[float]]:
    """Return the platform-wide hourly statement rate and weighted total for each hour bucket."""
    # Include hours with no statements, but only on days that have at least one statement.
    observed_hours = (
        training.select(time_bucket_index("hour_start", DAY).alias("day"))
        .distinct()
        .selectExpr("explode(sequence(day * 24, day * 24 + 23)) AS hour")
        .selectExpr("timestamp_seconds(hour * 3600) AS hour_start")
        .filter(F.col("hour_start") < cutoff)
        .select(_hour_bucket().alias("kind"), _recency_weight(cutoff).alias("hours"))
    )
    combined = union_by_name([observed_hours, training])
    bucket_totals = (
        combined.groupBy("kind").agg(*sum_columns("hours", "load")).collect()
    )

    # Hour buckets that the history is too short to cover fall back to the overall mean rate.
    mean_rate = sum(row.load for row in bucket_totals) / (
        sum(row.hours for row in bucket_totals) or 1.0
    )
    rates = [mean_rate] * NUM_HOUR_BUCKETS
    loads = [0.0] * NUM_HOUR_BUCKETS
    for row in bucket_totals:
        rates[row.kind], loads[row.kind] = row.load / row.hours, row.load
    return rates, loads


def _hour_bucket() -> Column:
    is_weekend = (F.weekday(utc_day("hour_start")) >= 5).cast("int")
    return (F.pmod(time_bucket_index("hour_start", HOUR), 24) + 24 * is_weekend).cast(
        "int"
    )


def _recency_weight(cutoff: datetime) -> Column:
    """Return a positive decay weight, quantized to 1/1024 so that sums are exact in any order."""
    half_lives = time_between("hour_start", F.lit(cutoff), HALF_LIFE_DAYS * DAY)
    return F.greatest(F.ceil(1024 * F.pow(0.5, half_lives)), F.lit(1)) / 1024


def _double_array(values: list[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")
