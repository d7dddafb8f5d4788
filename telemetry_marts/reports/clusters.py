"""Cluster reports on reliability by configuration, failure reasons and source coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import union_by_name
from telemetry_marts.functions.rules import log_failure
from telemetry_marts.functions.values import count_equal, ratio, sum_columns
from telemetry_marts.layers.bronze import aggregate_startup_counts
from telemetry_marts.operators.grouping import with_subtotals
from telemetry_marts.settings import Settings
from telemetry_marts.sources.events import cluster_events
from telemetry_marts.sources.feeds import Source, read_feed, read_recent


def cluster_reliability_by_config(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return startup failure rates by node type and runtime version, with subtotals for each.

    Unlike on the dashboard, each cluster is counted once, even if it logs to multiple workspaces.
    ``grouped_by`` distinguishes subtotal rows from groups with a null node type or version.
    """
    settings = settings or Settings.default()
    config_cols = ("node_type_id", "spark_version")
    config_totals_df = (
        read_feed(spark, source, "raw_clusters")
        .join(
            _startup_counts_per_cluster(spark, source, settings), "cluster_id", "left"
        )
        .groupBy(*config_cols)
        .agg(
            F.count("*").alias("cluster_count"),
            count_equal("state", "ERROR").alias("error_clusters"),
            *sum_columns("startup_attempts", "startup_failures"),
        )
    )
    grouping_sets = {
        "both": config_cols,
        "node_type": config_cols[:1],
        "version": config_cols[1:],
        "all": (),
    }
    return with_subtotals(config_totals_df, grouping_sets).withColumn(
        "failure_rate", ratio("startup_failures", "startup_attempts")
    )


def cluster_failure_reasons(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Count failures and affected clusters and workspaces by operation and reason.

    Counts cover the lookback window, and the failure total matches the cluster rollup. A missing
    operation or reason is grouped under the empty string.
    """
    settings = settings or Settings.default()
    log_df = read_recent(spark, source, "raw_diagnostics", settings)
    return (
        cluster_events(log_df.filter(log_failure("Clusters")), "operation", "reason")
        .groupBy("operation", "reason")
        .agg(
            F.count("*").alias("failures"),
            F.expr("count(DISTINCT nullif(cluster_id, '')) AS affected_clusters"),
            F.count_distinct("resource_id").alias("affected_workspaces"),
            F.min("time_generated").alias("first_seen"),
            F.max("time_generated").alias("last_seen"),
        )
    )


def cluster_source_coverage(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return clusters missing from the cluster listing, the metadata or the recent log.

    Unlike the dashboard, this report counts log events for clusters missing from the listing.
    """
    settings = settings or Settings.default()
    clusters_df = read_feed(spark, source, "raw_clusters")
    metadata_df = read_feed(spark, source, "raw_cluster_metadata")
    all_sources_df = union_by_name(
        [
            clusters_df.selectExpr("cluster_id", "true AS listed"),
            metadata_df.selectExpr("cluster_id", "true AS described"),
            _startup_counts_per_cluster(spark, source, settings).filter(
                "cluster_id != ''"
            ),
        ]
    )
    return (
        all_sources_df.groupBy("cluster_id")
        .agg(
            F.expr("count(listed) > 0 AS in_listing"),
            F.expr("count(described) > 0 AS in_metadata"),
            F.expr("coalesce(sum(startup_attempts), 0) AS log_events"),
            F.expr("coalesce(sum(startup_failures), 0) AS failed_events"),
        )
        .filter("NOT (in_listing AND in_metadata AND log_events > 0)")
    )


def _startup_counts_per_cluster(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return aggregate_startup_counts(
        read_recent(spark, source, "raw_diagnostics", settings), "cluster_id"
    )
