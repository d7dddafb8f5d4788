"""Diagnostics log exports: date-partitioned JSON Lines and sharded result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from telemetry_marts.frames import gathered_by
from telemetry_marts.functions.rules import is_recent
from telemetry_marts.functions.times import utc_day
from telemetry_marts.session import scratch_path
from telemetry_marts.settings import Settings
from telemetry_marts.sources.feeds import Source, read_feed
from telemetry_marts.sources.schemas import FEED_SCHEMAS

EXPORT_SCHEMA = StructType(
    [StructField("event_date", DateType()), *FEED_SCHEMAS["raw_diagnostics"]]
)
SHARD_COLUMNS = (
    "time_generated",
    "category",
    "status_s",
    "properties_s",
    "resource_id",
    "level",
)

# Spark's default JSON timestamp format truncates to milliseconds.
_EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def write_log_export(log_df: DataFrame, path: str) -> None:
    """Write the log to a new folder as JSON Lines, partitioned by UTC date.

    Rows with a null timestamp go to their own partition.
    """
    partitioned_df = gathered_by(
        log_df.withColumn("event_date", utc_day("time_generated")), "event_date"
    )
    writer = partitioned_df.write.partitionBy("event_date").option("timeZone", "UTC")
    writer.json(path, timestampFormat=_EXPORT_TIME_FORMAT)


def read_log_export(spark: SparkSession, path: str, settings: Settings) -> DataFrame:
    """Read the lookback window of an export, pruning earlier date partitions."""
    export_df = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(path)
    )
    return (
        export_df.filter(F.col("event_date") >= settings.lookback_start.date())
        .filter(is_recent("time_generated", settings))
        .select(*EXPORT_SCHEMA.names)
    )


def scan_diagnostics(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Export the diagnostics log as date-partitioned JSON Lines, then read its lookback window."""
    settings = settings or Settings.default()
    export_path = scratch_path(spark, "log-export")
    write_log_export(read_feed(spark, source, "raw_diagnostics"), export_path)
    return read_log_export(spark, export_path, settings)


def union_log_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Union the shards of a log export by column name, allowing their headers to differ.

    Column positions are resolved once per shard, before its rows are exploded. Columns missing
    from a header are null; if a header has duplicate names, the last occurrence is used.
    """
    # Positions are zero-based. A missing column gets a null position so that it cannot pick up
    # extra trailing cells.
    position_exprs = [
        f"size(column_names) - int(nullif(array_position(reverse(column_names), '{name}'), 0))"
        f" AS {name}"
        for name in SHARD_COLUMNS
    ]
    shards_df = read_feed(spark, source, "raw_log_shards")
    exploded_df = shards_df.selectExpr(
        "shard_id", "row_values", *position_exprs
    ).selectExpr(
        "shard_id", *SHARD_COLUMNS, "posexplode(row_values) AS (row_index, cells)"
    )
    cell_exprs = [f"get(cells, {name}) AS {name}" for name in SHARD_COLUMNS]
    events_df = exploded_df.selectExpr(
        "shard_id", "row_index + 1 AS row_no", *cell_exprs
    )
    return events_df.withColumn(
        "time_generated", _parse_iso_timestamp(F.col("time_generated"))
    )


def _parse_iso_timestamp(column: Column) -> Column:
    """Parse an ISO 8601 timestamp with a date, time and offset, returning null if invalid.

    A plain cast would also accept partial values such as '2024' or '12:00'.
    """
    with_seconds = F.regexp_replace(column, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(
        column.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
