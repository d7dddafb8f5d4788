"""Post-refresh summaries for operators, with one row per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.errors import MissingTableError
from telemetry_marts.frames import create_summary_df, union_by_name
from telemetry_marts.functions.rules import is_stale
from telemetry_marts.plans.tables import BRONZE, GOLD, SILVER, TABLES, Table
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts, WriteResult

# The key metric used to monitor each gold table.
HEADLINE_COLUMNS = {
    "infra_metrics": "cluster_startup_failure_count",
    "pipeline_metrics": "failed_runs",
    "dlt_metrics": "active_dlt_pipelines",
    "data_product_metrics": "stale_table_count",
    "query_performance_metrics": "slow_query_count",
}


def write_report(spark: SparkSession, results: Iterable[WriteResult]) -> DataFrame:
    """Return the rows written and the write status per table, including skipped tables."""
    rows = (
        {**asdict(result), "source_group": TABLES[result.table_name].source_group}
        for result in results
    )
    ddl = "table_name string, source_group string, row_count bigint, status string"
    return create_summary_df(spark, rows, ddl)


def bronze_freshness(marts: Marts) -> DataFrame:
    """Return the row count and latest ingestion timestamp of each persisted bronze snapshot."""
    snapshots = [
        t for t in BRONZE if t.source_group != "log" and marts.state(t.layer, t.name)
    ]
    return _summarize_tables(
        marts,
        snapshots,
        lambda table: [
            F.lit(table.source_group).alias("source_group"),
            _row_count(),
            _latest_ingestion_ts(),
        ],
    )


def extract_outcomes(marts: Marts, results: Iterable[WriteResult]) -> DataFrame:
    """Return write status, current row count and ingestion time for a refresh's bronze snapshots."""
    statuses = {result.table_name: result.status for result in results}
    snapshots = [
        table
        for table in BRONZE
        if table.name in statuses and table.source_group != "log"
    ]
    return _summarize_tables(
        marts,
        snapshots,
        lambda table: [
            F.lit(statuses[table.name]).alias("status"),
            _row_count(),
            _latest_ingestion_ts(),
        ],
    )


def silver_summary(marts: Marts, settings: Settings) -> DataFrame:
    """Return the total and flagged row counts of each silver table."""
    flag_conditions = {
        "infra_health": F.expr("startup_failure = 1"),
        "pipeline_health": F.expr("is_failed = 1"),
        "dlt_health": F.expr("is_active = 1"),
        "query_history": F.expr("is_slow_query = 1"),
        "table_accessibility": is_stale("last_access_time", settings),
    }
    return _summarize_tables(
        marts,
        SILVER,
        lambda table: [
            _row_count(),
            F.count_if(flag_conditions[table.name]).alias("flagged_rows"),
        ],
    )


def gold_summary(marts: Marts) -> DataFrame:
    """Return the row count and key metric total of each gold table."""
    return _summarize_tables(
        marts,
        GOLD,
        lambda table: [
            _row_count(),
            F.sum(HEADLINE_COLUMNS[table.name]).alias("headline"),
        ],
    )


def refresh_progress(marts: Marts) -> DataFrame:
    """Return each persisted table's row count and the full refresh attempt that wrote it, if any."""
    states = {table: marts.state(table.layer, table.name) for table in TABLES.values()}

    def build_agg_exprs(table: Table) -> list[Column]:
        attempt = F.lit(states[table].note.get("attempt")).cast("int")
        return [
            F.lit(table.layer).alias("layer"),
            attempt.alias("attempt"),
            _row_count(),
        ]

    return _summarize_tables(
        marts, [table for table, state in states.items() if state], build_agg_exprs
    )


def _summarize_tables(
    marts: Marts,
    tables: Iterable[Table],
    build_agg_exprs: Callable[[Table], list[Column]],
) -> DataFrame:
    summary_dfs = [
        marts.read(table.layer, table.name).agg(
            F.lit(table.name).alias("table_name"), *build_agg_exprs(table)
        )
        for table in tables
    ]
    if not summary_dfs:
        raise MissingTableError(f"No such tables have been saved in {marts.root}")
    return union_by_name(summary_dfs)


def _row_count() -> Column:
    return F.expr("count(*) AS row_count")


def _latest_ingestion_ts() -> Column:
    return F.expr("max(ingestion_ts) AS ingestion_ts")
