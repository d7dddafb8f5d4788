"""Definitions and dependencies of the 22 bronze, silver and gold tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from telemetry_marts.frames import create_empty_df
from telemetry_marts.layers import bronze, gold, silver
from telemetry_marts.settings import Settings
from telemetry_marts.sources.feeds import Source, has_feed, read_feed, read_recent
from telemetry_marts.sources.schemas import EVENT_TIME_COLUMNS, FEED_SCHEMAS

SOURCE_GROUPS = ("api", "system", "log")

# The only optional feed: a platform may not have diagnostic logging enabled.
LOG_FEED = "raw_diagnostics"


@dataclass(frozen=True)
class Table:
    """A table definition, including its inputs and transformation.

    Attributes:
        transform: Called with the input DataFrames in order, plus ``settings`` if it declares
            that parameter.
        inputs: Feed names for a bronze table; otherwise table names from the upstream layer.
        source_group: For a bronze table, the source system of its feed.
    """

    layer: str
    name: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    source_group: str | None = None

    def build(
        self, read_input: Callable[[str], DataFrame], settings: Settings
    ) -> DataFrame:
        """Build the table's DataFrame, loading each input by name with ``read_input``."""
        accepts_settings = "settings" in inspect.signature(self.transform).parameters
        kwargs = {"settings": settings} if accepts_settings else {}
        return self.transform(*map(read_input, self.inputs), **kwargs)


BRONZE = (
    Table("bronze", "clusters", bronze.clusters, ("raw_clusters",), "api"),
    Table("bronze", "job_runs", bronze.job_runs, ("raw_job_runs",), "api"),
    Table("bronze", "pipelines", bronze.job_definitions, ("raw_jobs",), "api"),
    Table(
        "bronze",
        "dlt_pipelines",
        bronze.dlt_definitions,
        ("raw_dlt_definitions",),
        "api",
    ),
    Table(
        "bronze", "sql_warehouses", bronze.sql_warehouses, ("raw_warehouses",), "api"
    ),
    Table(
        "bronze",
        "sql_query_history",
        bronze.recent_history,
        ("raw_query_history",),
        "system",
    ),
    Table(
        "bronze", "job_history", bronze.recent_history, ("raw_job_history",), "system"
    ),
    Table(
        "bronze",
        "cluster_metadata",
        bronze.stamped,
        ("raw_cluster_metadata",),
        "system",
    ),
    Table("bronze", "table_metadata", bronze.table_metadata, ("raw_tables",), "system"),
    Table("bronze", "monitor_clusters", bronze.monitor_clusters, (LOG_FEED,), "log"),
    Table("bronze", "monitor_storage", bronze.monitor_storage, (LOG_FEED,), "log"),
    Table("bronze", "monitor_workspace", bronze.monitor_workspace, (LOG_FEED,), "log"),
)
SILVER = (
    Table(
        "silver", "infra_health", silver.infra_health, ("clusters", "monitor_clusters")
    ),
    Table("silver", "pipeline_health", silver.job_health, ("job_runs", "pipelines")),
    Table("silver", "dlt_health", silver.dlt_health, ("dlt_pipelines",)),
    Table("silver", "query_history", silver.query_history, ("sql_query_history",)),
    Table(
        "silver", "table_accessibility", silver.table_accessibility, ("table_metadata",)
    ),
)
GOLD = (
    Table("gold", "infra_metrics", gold.infra_metrics, ("infra_health",)),
    Table("gold", "pipeline_metrics", gold.job_metrics, ("pipeline_health",)),
    Table("gold", "dlt_metrics", gold.dlt_metrics, ("dlt_health",)),
    Table(
        "gold",
        "data_product_metrics",
        gold.data_product_metrics,
        ("table_accessibility",),
    ),
    Table(
        "gold",
        "query_performance_metrics",
        gold.query_performance_metrics,
        ("query_history",),
    ),
)
TABLES = {table.name: table for table in BRONZE + SILVER + GOLD}


def get_input_tables(tables: Iterable[Table]) -> list[Table]:
    """Return the direct upstream tables of the given tables, in refresh order."""
    input_names = {name for table in tables for name in table.inputs}
    return [table for table in TABLES.values() if table.name in input_names]


def get_upstream_feeds(tables: Collection[Table]) -> set[str]:
    """Return the feeds that the given tables depend on, directly or transitively."""
    direct_feeds = {
        name for table in tables for name in table.inputs if name not in TABLES
    }
    return (
        direct_feeds | get_upstream_feeds(get_input_tables(tables)) if tables else set()
    )


def derive_table(
    spark: SparkSession, source: Source, name: str, settings: Settings
) -> DataFrame:
    """Build a table as one lazy query plan over the feeds, without persisting intermediates.

    A missing diagnostics log is treated as empty.
    """
    if name in TABLES:
        return TABLES[name].build(
            lambda input_name: derive_table(spark, source, input_name, settings),
            settings,
        )
    if name == LOG_FEED and not has_feed(spark, source, name):
        return create_empty_df(spark, FEED_SCHEMAS[name])
    if name in EVENT_TIME_COLUMNS:
        return read_recent(spark, source, name, settings)
    return read_feed(spark, source, name)
