"""Per-job run counts, updated incrementally from polls of the run listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.frames import cached
from telemetry_marts.functions.rules import run_failed, run_succeeded
from telemetry_marts.functions.values import flag
from telemetry_marts.incremental.current_runs import (
    PRECEDENCE,
    CurrentRuns,
    get_latest_versions,
    to_run_versions,
)
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.saved_table import Batch
from telemetry_marts.sinks.tally import PartialAggregateTable
from telemetry_marts.sources.feeds import Source
from telemetry_marts.sources.listings import JOB_RUNS, LINE_COLUMNS
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.runner import StreamJob

COUNT_COLUMNS = (
    "total_runs",
    "successful_runs",
    "failed_runs",
    "open_runs",
    "timed_runs",
    "total_ms",
)


class JobMetrics(StreamJob):
    """Counts each run once, in its latest state.

    For each run in a batch, the previous version's counts are retracted and the latest version's
    counts are added. Other runs are not re-aggregated.
    """

    name = "job-metrics"
    result_name = "stream_job_metrics"
    feed = "raw_listing_lines"
    columns = LINE_COLUMNS
    result_columns = """
        job_id bigint, total_runs bigint, successful_runs bigint, failed_runs bigint,
        open_runs bigint, avg_duration_minutes double
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root, settings)
        self.current = CurrentRuns(spark, root)
        sums = dict.fromkeys(COUNT_COLUMNS, "sum")
        self.metrics = PartialAggregateTable(
            spark, f"{root}/metrics", None, ["job_id"], **sums
        )

    def wants(self) -> Column:
        return JOB_RUNS.includes()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_run_versions(JOB_RUNS.entries(stream_df)).select(
            "run_id", *PRECEDENCE, "start_week"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            # Update the metrics first, while the runs table still holds the versions to retract.
            self.metrics.add(self._corrections(batch_df), batch)
            self.current.merge_versions(batch_df, batch)

    def result_sql(self) -> str:
        return f"""
            SELECT *, try_divide(double(total_ms), timed_runs) / 60000 AS avg_duration_minutes
            FROM {self.metrics.as_sql()}
            WHERE total_runs > 0
        """

    def _corrections(self, incoming: DataFrame) -> DataFrame:
        previous = self.current.saved_versions_of(incoming)
        latest = get_latest_versions(incoming.unionByName(previous))
        return _signed_counts(latest, 1).unionByName(_signed_counts(previous, -1))


def _signed_counts(runs: DataFrame, sign: int) -> DataFrame:
    counts = {
        "total_runs": F.lit(1),
        "successful_runs": flag(run_succeeded()),
        "failed_runs": flag(run_failed()),
        "open_runs": flag(F.isnull("result_state")),
        "timed_runs": flag(F.isnotnull("duration_ms")),
        "total_ms": F.col("duration_ms").cast("decimal(38, 0)"),
    }
    return runs.select(
        "job_id", *((count * sign).alias(name) for name, count in counts.items())
    )


def stream_job_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Stream polls of the run listing into per-job counts of runs in their latest state."""
    return replay(JobMetrics, spark, source)
