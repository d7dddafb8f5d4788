"""Build SCD Type 2 histories from repeated polls that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_marts.functions.times import utc_midnight, utc_day
from telemetry_marts.incremental.deliveries import split_evenly
from telemetry_marts.operators.grouping import greatest_per_key
from telemetry_marts.session import scratch_path
from telemetry_marts.sinks.publishing import LiveJob
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from telemetry_marts.sources.feeds import Source, read_feed
from telemetry_marts.sources.listings import JOBS

JOB_SETTINGS = (
    "name",
    "cron",
    "pause_status",
    "max_concurrent_runs",
    "timeout_seconds",
)


class PollHistory:
    """SCD Type 2 history with a new version whenever an entity's tracked values change.

    A late-arriving poll can split a version or move its start, so the polls are stored too. A
    merge rebuilds versions from the batch's earliest poll date. Versions that ended before that
    date, and their polls, are not read.

    Attributes:
        versions: Table with the key, ``version_no``, ``valid_from``, ``valid_to``, the tracked
            columns, and a ``replaced_by`` struct holding the next version's values.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, tracked: Sequence[str]
    ) -> None:
        self.key = key
        self.tracked = tuple(tracked)
        self.polls = SavedTable(spark, f"{root}/polls", "poll_date")
        self.versions = SavedTable(spark, f"{root}/versions", "end_date")

    def merge(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Merge entries containing the key, ``polled_at``, ``line_id`` and the tracked columns.

        Version updates are idempotent, with or without a ``batch``.
        """
        if self.versions.has_applied(batch):
            return
        polls = entries.select(self.key, "polled_at", "line_id", *self.tracked)
        self.polls.append(polls.withColumn("poll_date", utc_day("polled_at")), batch)
        poll_dates = self.polls.last_append_dates()
        if self.versions.state() is None:
            self.versions.replace(
                self._versions_of(self._sightings(date.min)), batch=batch
            )
        elif poll_dates:
            self._rebuild_from(min(poll_dates), batch)

    def _rebuild_from(self, start_date: date, batch: Batch | None) -> None:
        affected_dates = {
            day for day in self.versions.dates() if day is None or day >= start_date
        }
        # Seed with the version in effect just before start_date to avoid reading earlier polls.
        seed_versions = (
            self.versions.read(affected_dates)
            .filter(F.col("valid_from") < utc_midnight(F.lit(start_date)))
            .select(self.key, "version_no", "valid_from", *self.tracked)
        )
        observations = seed_versions.unionByName(self._sightings(start_date))
        self.versions.replace(self._versions_of(observations), affected_dates, batch)

    def _sightings(self, start_date: date) -> DataFrame:
        polls = self.polls.read(
            {day for day in self.polls.dates() if day >= start_date}
        )
        deduplicated = greatest_per_key(polls, [self.key, "polled_at"], ["line_id"])
        return deduplicated.selectExpr(
            self.key,
            "int(NULL) AS version_no",
            "polled_at AS valid_from",
            *self.tracked,
        )

    def _versions_of(self, observations: DataFrame) -> DataFrame:
        # The input is already deduplicated to one row per entity and poll.
        window = Window.partitionBy(self.key).orderBy("valid_from")
        values = F.struct(*self.tracked)
        flagged = observations.withColumn(
            "unchanged", values.eqNullSafe(F.lag(values).over(window))
        )
        first_version_no = F.coalesce(F.first("version_no").over(window), F.lit(1))
        return (
            flagged.filter("NOT unchanged")
            .select(
                self.key,
                (first_version_no + F.row_number().over(window) - 1).alias(
                    "version_no"
                ),
                "valid_from",
                F.lead("valid_from").over(window).alias("valid_to"),
                *self.tracked,
                F.lead(values).over(window).alias("replaced_by"),
            )
            .withColumn("end_date", utc_day("valid_to"))
        )


class JobDefinitionHistory(LiveJob):
    """Version history of each job's settings, for finding changes that preceded a failure."""

    result_name = "job_definition_history"
    result_columns = """
        job_id bigint, version_no int, valid_from timestamp, valid_to timestamp, name string,
        cron string, pause_status string, max_concurrent_runs bigint, timeout_seconds bigint
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.history = PollHistory(spark, root, "job_id", JOB_SETTINGS)

    def merge_polls(self, lines: DataFrame, batch: Batch | None = None) -> None:
        """Merge one delivery's valid job lines. Pass ``batch`` to skip reprocessing on retry."""
        entries = JOBS.entries(lines).select("*", "settings.*", "settings.schedule.*")
        self.history.merge(entries, batch)
        self.publish()

    def replay(self, source: Source, deliveries: int = 2) -> None:
        """Merge archived polls in ``deliveries`` batches."""
        lines = read_feed(self.spark, source, "raw_listing_lines")
        for delivery in split_evenly(lines, "raw_listing_lines", deliveries):
            self.merge_polls(delivery)

    def result_sql(self) -> str:
        """Return SQL for one row per job and version; current versions have a null ``valid_to``."""
        return f"SELECT * FROM {self.history.versions.as_sql()}"


def job_definition_history(
    spark: SparkSession, source: Source, deliveries: int = 2
) -> DataFrame:
    """Merge the job listing polls and return each job's settings with validity periods."""
    history = JobDefinitionHistory(spark, scratch_path(spark, "job-history"))
    history.replay(source, deliveries)
    return history.read()
