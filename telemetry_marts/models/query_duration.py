"""Predict a statement's duration from its workload and warehouse configuration."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.rules import statement_failed
from telemetry_marts.models.linear import LinearModel, fit_least_squares
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed

# These values are one-hot encoded; all other values, including null, fall back to the intercept.
STATEMENT_TYPES = ("SELECT", "INSERT", "MERGE", "UPDATE", "DELETE", "DESCRIBE")
WAREHOUSE_SIZES = ("2X-Small", "X-Small", "Small", "Medium", "Large", "X-Large")

# The logarithm of the longest duration that the query history can store.
MAX_LOG_MS = math.log(2**63)


def query_duration_model(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    scored_days: int = 7,
) -> DataFrame:
    """Compare actual and predicted durations in the last ``scored_days``, training on earlier data.

    The model is linear in log duration, so workload, warehouse size and engine have multiplicative
    effects. ``slowdown`` identifies small but slow statements that a fixed threshold would miss.
    """
    settings = settings or Settings.default()
    history = read_feed(spark, source, "raw_query_history")
    valid_statements = history.filter(~statement_failed()).filter("duration_ms >= 0")
    warehouses = read_feed(spark, source, "raw_warehouses").selectExpr(
        "id AS warehouse_id", "cluster_size", "enable_photon"
    )
    features = _features()

    def build_feature_df(time_filter: Column) -> DataFrame:
        workload_cols = ("warehouse_id", "statement_type", "data_scanned_bytes")
        statements = deduplicate_statements(
            valid_statements.filter(time_filter), *workload_cols, "duration_ms"
        )
        joined = lookup_join(
            statements, warehouses, ["warehouse_id"], "query_id", how="left"
        )
        return joined.withColumns(features)

    is_training = F.col("start_time") < settings.days_earlier(scored_days).as_of
    if valid_statements.filter(is_training).isEmpty():
        model = LinearModel(0.0)
    else:
        training = build_feature_df(is_training).withColumn(
            "log_ms", F.log1p("duration_ms")
        )
        model = fit_least_squares(training, list(features), "log_ms")

    expected_ms = F.expm1(
        F.greatest(F.least(model.column(), F.lit(MAX_LOG_MS)), F.lit(0.0))
    )
    return (
        build_feature_df(~is_training)
        .select("query_id", "duration_ms", expected_ms.alias("expected_ms"))
        .withColumn("slowdown", F.expr("(double(duration_ms) + 1) / (expected_ms + 1)"))
    )


def _features() -> dict[str, Column]:
    conditions = {
        "no_scan": "data_scanned_bytes <= 0",
        "unknown_scan": "data_scanned_bytes IS NULL",
        "fast_engine": "enable_photon",
        **{
            f"is_{stmt_type}": f"statement_type = '{stmt_type}'"
            for stmt_type in STATEMENT_TYPES
        },
        **{f"on_{size}": f"cluster_size = '{size}'" for size in WAREHOUSE_SIZES},
    }
    indicators = {
        name: F.expr(f"if({condition}, 1, 0)") for name, condition in conditions.items()
    }
    return {"log_bytes": F.expr("log1p(greatest(data_scanned_bytes, 0))"), **indicators}
