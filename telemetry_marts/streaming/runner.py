"""Base class for streaming jobs that process a feed in checkpointed micro-batches."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetry_marts.errors import UsageError
from telemetry_marts.files import SharedPath
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.publishing import LiveJob
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from telemetry_marts.sinks.tally import PartialAggregateTable
from telemetry_marts.sources.feeds import Source, read_feed, read_feed_stream


class StreamJob(LiveJob):
    """Incrementally updates tables from one feed, storing them and its checkpoint under ``root``.

    The result does not depend on the order in which rows arrive.

    Attributes:
        name: The job name used on the command line and in the checkpoint path.
        feed: The feed that the job consumes.
        columns: The required feed columns; no others are read.
        static_feeds: Maps each extra constructor argument to the feed passed as a static DataFrame.
    """

    name: ClassVar[str]
    feed: ClassVar[str]
    columns: ClassVar[tuple[str, ...]]
    static_feeds: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root)
        self.settings = settings

    @classmethod
    def static_inputs(cls, spark: SparkSession, source: Source) -> dict[str, DataFrame]:
        """Read the static feeds from a source, keyed by constructor argument name."""
        return {
            name: read_feed(spark, source, feed)
            for name, feed in cls.static_feeds.items()
        }

    def wants(self) -> Column:
        """Return the predicate that selects the job's rows. It is pushed down to the file scan."""
        return F.lit(True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any transformations to the streaming DataFrame before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Merge one micro-batch of prepared rows.

        After a crash the same batch is retried, possibly with some tables already updated.
        """

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, until caught up.

        Raises:
            UsageError: The root has tables but no checkpoint for this job. Batch IDs would restart
                at 0, so new batches would be mistaken for ones already committed.
        """
        root = SharedPath(self.spark, self.root)
        checkpoint_dir = root / f"_progress/{self.name}"
        if not self.has_tables():
            self.publish()
        elif not checkpoint_dir.exists():
            raise UsageError(
                f"{root} has tables but no progress of {self.name}; use a new root"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df.filter(self.wants()).select(*self.columns))
            .writeStream.option("checkpointLocation", str(checkpoint_dir))
            .foreachBatch(self._take_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the Parquet files added to ``input_dir`` since the last run, then stop."""
        stream_df = read_feed_stream(
            self.spark, input_dir, self.feed, files_per_batch=files_per_batch
        )
        self.start(stream_df).awaitTermination()

    def table(
        self, name: str, date_column: str | None = None, gather: bool = False
    ) -> SavedTable:
        """Return the named table under the job's root."""
        return SavedTable(self.spark, f"{self.root}/{name}", date_column, gather)

    def tally(
        self, name: str, keys: Sequence[str], /, **aggregations: str
    ) -> PartialAggregateTable:
        """Return the named partial aggregate table. Rows need a ``week`` column for retention."""
        return PartialAggregateTable(
            self.spark, f"{self.root}/{name}", "week", keys, **aggregations
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only affects the stream's session. Spark's default, INT96, has no stats for data skipping.
        batch_df.sparkSession.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        self.apply(batch_df, Batch("stream", batch_id))
        self.publish()
