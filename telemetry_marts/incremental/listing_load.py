"""Load raw listing exports into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import cached, union_by_name
from telemetry_marts.functions.times import from_epoch_ms, utc_day
from telemetry_marts.session import run_concurrently, scratch_path
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from telemetry_marts.sources.feeds import Source, read_feed
from telemetry_marts.sources.listings import (
    CLUSTERS,
    JOB_RUNS,
    JOBS,
    LISTINGS,
    Listing,
    classify_lines,
    get_rejected_lines,
)


class ListingTables:
    """One typed table per listing plus a quarantine table. Each line is written to exactly one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        def make_table(name: str) -> SavedTable:
            return SavedTable(spark, f"{root}/{name}", "poll_date")

        self.spark = spark
        self.typed = {listing: make_table(listing.name) for listing in LISTINGS}
        self.quarantine = make_table("quarantine")

    def load(self, lines: DataFrame, batch: Batch) -> None:
        """Append an export, quarantining invalid lines instead of failing. Idempotent per batch."""
        # Keep the raw text only for rejected lines.
        parsed = classify_lines(lines).withColumn(
            "body", F.expr("nvl2(reason, body, NULL)")
        )
        rows_by_table = {
            table: listing.usable(parsed) for listing, table in self.typed.items()
        }
        rows_by_table[self.quarantine] = get_rejected_lines(parsed)

        def append(table: SavedTable) -> None:
            table.append(
                rows_by_table[table].withColumn("poll_date", utc_day("polled_at")),
                batch,
            )

        with cached(parsed):
            run_concurrently(self.spark, append, rows_by_table)

    def outcomes(self) -> DataFrame:
        """Return each line's load outcome with its entity's ID, state and start time."""

        def select_loaded(
            listing: Listing, state: Column, start_time: Column
        ) -> DataFrame:
            entries = self.typed[listing].read()
            return entries.select(
                "line_id",
                F.lit(listing.name).alias("listing"),
                F.lit("loaded").alias("outcome"),
                F.col(listing.id_field).cast("string").alias("entity_id"),
                state.alias("state"),
                start_time.alias("start_time"),
            )

        started_at = from_epoch_ms("start_time")
        return union_by_name(
            [
                select_loaded(CLUSTERS, F.col("state"), started_at),
                select_loaded(JOB_RUNS, F.col("state.life_cycle_state"), started_at),
                select_loaded(JOBS, F.lit("ACTIVE"), F.lit(None)),
                self.quarantine.read().selectExpr(
                    "line_id", "listing", "reason AS outcome"
                ),
            ]
        )


def listing_export_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the listing export into typed tables and return each line's load outcome."""
    tables = ListingTables(spark, scratch_path(spark, "listings"))
    tables.load(read_feed(spark, source, "raw_listing_lines"), Batch("export"))
    return tables.outcomes()
