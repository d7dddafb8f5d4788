"""Maintain the current state of each job run by upserting polls of the run listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.functions.times import utc_week
from telemetry_marts.incremental.deliveries import split_evenly
from telemetry_marts.layers.bronze import flatten_runs
from telemetry_marts.operators.bloom import bloom_prefilter
from telemetry_marts.operators.grouping import greatest_per_key
from telemetry_marts.session import run_actions_concurrently, scratch_path
from telemetry_marts.sinks.merging import append_new_rows
from telemetry_marts.sinks.publishing import LiveJob
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from telemetry_marts.sinks.tally import PartialAggregateTable
from telemetry_marts.sources.feeds import Source, read_feed
from telemetry_marts.sources.listings import JOB_RUNS

# Ordering columns that determine a run's latest version. Snapshot rows have a null poll time, so
# any polled row takes precedence. Among snapshot rows, the longest duration is the latest.
PRECEDENCE = (
    "polled_at",
    "line_id",
    "duration_ms",
    "result_state",
    "life_cycle_state",
    "job_id",
)


def to_run_versions(entries: DataFrame) -> DataFrame:
    """Convert parsed run listing entries to the runs table schema."""
    flattened = flatten_runs(entries, "polled_at", "line_id")
    return flattened.withColumn("start_week", utc_week("start_time"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each run according to ``PRECEDENCE``."""
    return greatest_per_key(versions, ["run_id"], PRECEDENCE)


class CurrentRuns(LiveJob):
    """Merge-on-read runs table: writes add only polled runs, and reads pick the latest versions.

    A run's current version is the maximum of its versions, so merges are idempotent and
    order-independent. Runs are never deleted.
    """

    result_name = "job_runs_upsert"
    result_columns = """
        run_id bigint, job_id bigint, result_state string, life_cycle_state string,
        duration_ms bigint, polled_at timestamp
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.runs = PartialAggregateTable(
            spark, f"{root}/runs", "start_week", ["run_id"], version="max"
        )
        self.quarantine = SavedTable(spark, f"{root}/quarantine", "poll_week")

    def merge_snapshot(self, listing: DataFrame) -> None:
        """Merge a full run listing, typically as the initial load."""
        snapshot = listing.withColumns(
            {
                "polled_at": F.lit(None).cast("timestamp"),
                "line_id": F.lit(None).cast("bigint"),
            }
        )
        self.runs.add_unfolded(_with_version_struct(to_run_versions(snapshot)))
        self.publish()

    def merge_polls(self, lines: DataFrame) -> None:
        """Upsert polled runs and quarantine invalid lines."""
        rejected = JOB_RUNS.rejects(lines).withColumn(
            "poll_week", utc_week("polled_at")
        )
        run_actions_concurrently(
            self.spark,
            lambda: append_new_rows(self.quarantine, rejected, ["line_id"]),
            lambda: self.merge_versions(to_run_versions(JOB_RUNS.entries(lines))),
        )
        self.publish()

    def merge_versions(self, versions: DataFrame, batch: Batch | None = None) -> None:
        """Merge rows produced by :func:`to_run_versions`."""
        self.runs.add(_with_version_struct(versions), batch)

    def saved_versions_of(self, polled: DataFrame) -> DataFrame:
        """Return the latest stored version of each polled run that exists in the table.

        Run IDs increase over time, so a range filter lets the scan skip files of older runs.
        """
        if not self.runs.parts.dates():
            return polled.limit(0)
        min_id, max_id = polled.agg(F.min("run_id"), F.max("run_id")).first()
        in_range = self.runs.parts.read().filter(
            F.col("run_id").between(min_id, max_id)
        )
        saved = bloom_prefilter(in_range, polled, ["run_id"]).select(
            "run_id", "version.*"
        )
        return get_latest_versions(saved).join(
            polled.select("run_id").distinct(), "run_id", "semi"
        )

    def replay(self, source: Source, deliveries: int = 2) -> None:
        """Load an archived run listing, then merge later polls in ``deliveries`` batches."""
        self.merge_snapshot(read_feed(self.spark, source, "raw_job_runs"))
        lines = read_feed(self.spark, source, "raw_listing_lines")
        for delivery in split_evenly(lines, "raw_listing_lines", deliveries):
            self.merge_polls(delivery)

    def result_sql(self) -> str:
        """Return SQL for one row per run, with all columns taken from its current version."""
        return f"SELECT run_id, version.* FROM {self.runs.as_sql()}"


def _with_version_struct(versions: DataFrame) -> DataFrame:
    other_columns = [
        name for name in versions.columns if name not in ("run_id", *PRECEDENCE)
    ]
    return versions.withColumn("version", F.struct(*PRECEDENCE, *other_columns))


def job_runs_upsert(
    spark: SparkSession, source: Source, deliveries: int = 2
) -> DataFrame:
    """Load the run listing, upsert later polls, and return each run's current state."""
    table = CurrentRuns(spark, scratch_path(spark, "current-runs"))
    table.replay(source, deliveries)
    return table.read()
