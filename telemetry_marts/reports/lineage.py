"""Table-level lineage reports derived from write statements in the query history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import materialize
from telemetry_marts.functions.rules import is_base_table, is_stale, statement_failed
from telemetry_marts.functions.text import (
    inventory_table_name,
    table_written,
    tables_read,
    user_name,
)
from telemetry_marts.operators.graphs import (
    connected_components,
    longest_paths,
    nearest_origins,
    reach_counts,
    shortest_cycles,
)
from telemetry_marts.operators.joins import lookup_join
from telemetry_marts.operators.ordered import as_of_join
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import deduplicate_statements
from telemetry_marts.sources.feeds import Source, read_feed, read_recent


def lineage_edges(query_history: DataFrame) -> DataFrame:
    """Extract distinct ``source`` to ``target`` table edges from write statements."""
    edges = _write_statements(query_history).select(
        F.explode(tables_read("text")).alias("source"), "target"
    )
    return edges.filter("target NOT IN ('', source)").distinct()


def _write_statements(query_history: DataFrame) -> DataFrame:
    """Return successful candidate write statements with their ``target`` table ('' if none)."""
    statements = query_history.filter(~statement_failed()).withColumn(
        "text", F.lower("query_text")
    )
    # Pre-filter by substring to skip regex matching on the many read-only statements.
    return statements.filter("contains(text, 'into')").withColumn(
        "target", table_written("text")
    )


def lineage_downstream_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's direct and transitive dependents, which break if it fails or is dropped.

    A table in a cycle does not count as its own dependent. ``max_hops`` is the shortest-path
    distance to its farthest dependent.
    """
    return reach_counts(_materialize_edges(spark, source)).selectExpr(
        "node AS table_name",
        "direct AS direct_dependents",
        "reachable AS all_dependents",
        "max_hops",
    )


def lineage_outdated_inputs(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find tables that appear fresh but depend, directly or transitively, on a stale table.

    Each table is reported with its nearest stale input, with ties broken alphabetically.
    """
    settings = settings or Settings.default()
    inventory = read_feed(spark, source, "raw_tables")
    stale_tables = inventory.filter(
        is_base_table() & is_stale("last_altered_at", settings)
    )
    origins = stale_tables.select(inventory_table_name().alias("node")).distinct()
    return nearest_origins(_materialize_edges(spark, source), origins).selectExpr(
        "node AS table_name", "origin AS outdated_input", "hops"
    )


def lineage_table_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group tables into data products using the lineage graph's weakly connected components.

    Each group is named after its alphabetically first table.
    """
    members = connected_components(_materialize_edges(spark, source))
    sizes = members.groupBy("component").count()
    return lookup_join(members, sizes, ["component"], spread_by="node").selectExpr(
        "node AS table_name", "component AS group_name", "count AS group_size"
    )


def lineage_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find tables with circular dependencies, which have no safe rebuild order.

    Bad rows can propagate back into these tables after a repair. ``cycle_length`` is the number
    of tables in the shortest cycle containing the table.
    """
    return shortest_cycles(_materialize_edges(spark, source)).toDF(
        "table_name", "cycle_length"
    )


def lineage_unread_tables(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find tables that are still written to but not queried, directly or via downstream tables.

    Writes keep a table from appearing stale, so the dashboard cannot show this wasted work.
    Only reads and writes in the lookback window are counted. A statement with a SELECT and no
    target table counts as a read, even if its ``statement_type`` is different or null.
    """
    settings = settings or Settings.default()
    recent = read_recent(spark, source, "raw_query_history", settings)
    statements = recent.filter(~statement_failed()).withColumn(
        "text", F.lower("query_text")
    )
    is_read_only = F.col("text").rlike(r"(?<!\w)select(?!\w)") & (
        table_written("text") == ""
    )
    selects = statements.filter((F.col("statement_type") == "SELECT") | is_read_only)
    queried_tables = materialize(
        selects.select(F.explode(tables_read("text")).alias("node")).distinct()
    )
    reversed_edges = _materialize_edges(spark, source).selectExpr(
        "target AS source", "source AS target"
    )
    used_tables = queried_tables.union(
        nearest_origins(reversed_edges, queried_tables).select("node")
    )
    write_stats = (
        deduplicate_statements(
            _write_statements(recent), "target", "start_time", "duration_ms"
        )
        .groupBy(F.col("target").alias("table_name"))
        .agg(
            F.count("*").alias("writing_queries"),
            F.sum("duration_ms").alias("total_ms"),
            F.max("start_time").alias("last_written_at"),
        )
    )
    return write_stats.filter("table_name != ''").join(
        used_tables.toDF("table_name"), "table_name", "anti"
    )


def lineage_rebuild_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a topological rebuild order and earliest completion times for all derived tables.

    Mutually dependent tables form a unit, named after its first table, and are rebuilt
    sequentially. Units in the same ``wave`` can run in parallel once earlier waves have finished.
    A table's cost is the duration of its slowest successful load; ``ready_ms`` is the cumulative
    cost along the critical path.
    """
    writes = _write_statements(read_feed(spark, source, "raw_query_history")).filter(
        "target != ''"
    )
    loads = materialize(
        writes.withColumn("source", F.explode_outer(tables_read("text")))
        .groupBy("source", "target")
        .agg(F.expr("greatest(max(duration_ms), 0) AS cost"))
    )
    tables = loads.selectExpr(
        "stack(2, target, cost, source, 0L) AS (node, cost)"
    ).dropna()
    costs = materialize(tables.groupBy("node").agg(F.max("cost").alias("cost")))
    return longest_paths(
        loads.filter("source != target").drop("cost"), costs
    ).selectExpr(
        "node AS table_name", "unit AS unit_name", "hops AS wave", "cost AS ready_ms"
    )


def failed_load_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """For each table with a failed load, count the reads and users exposed before it recovered.

    A read is exposed if the latest load completed as of its start time had failed. When loads tie
    on end time, a successful one takes precedence. Loads with no end time are ignored.
    """
    history = read_feed(spark, source, "raw_query_history")
    statements = materialize(
        deduplicate_statements(
            history.withColumn("text", F.lower("query_text")),
            table_written("text").alias("target"),
            tables_read("text").alias("sources"),
            statement_failed().alias("failed"),
            user_name("user_email").alias("reader"),
            "start_time",
            "end_time",
        )
    )
    # Encode end time and status in a single sort key: even for failure, odd for success.
    loads = statements.filter("target != '' AND end_time IS NOT NULL").selectExpr(
        "target AS table_name",
        "end_time time",
        "2 * unix_micros(end_time) + int(NOT failed) load",
    )
    failure_stats = loads.groupBy("table_name").agg(
        F.expr("count_if(load % 2 = 0) AS failed_loads"),
        F.expr("max(load) % 2 = 0 AS still_failed"),
    )
    failure_stats = materialize(failure_stats.filter("failed_loads > 0"))

    reads = statements.filter("NOT failed").selectExpr(
        "explode(array_remove(sources, target)) AS table_name",
        "start_time AS time",
        "reader",
    )
    candidate_reads = lookup_join(
        reads, failure_stats.select("table_name"), ["table_name"], spread_by="time"
    )
    exposure = (
        as_of_join(candidate_reads, loads, ["table_name"], "time", "load")
        .filter("load % 2 = 0")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("exposed_reads"),
            F.count_distinct("reader").alias("exposed_users"),
        )
    )
    return failure_stats.join(exposure, "table_name", "left").fillna(0)


def _materialize_edges(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(lineage_edges(read_feed(spark, source, "raw_query_history")))
