"""Replay an archived feed through a new streaming job in scratch space, including restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from telemetry_marts.files import SharedPath
from telemetry_marts.frames import write_parquet
from telemetry_marts.functions.values import flag
from telemetry_marts.incremental.deliveries import delivery_index
from telemetry_marts.session import run_concurrently, scratch_path
from telemetry_marts.settings import Settings
from telemetry_marts.sources.feeds import (
    Source,
    read_feed,
    read_feed_stream,
    streamable_folder,
)
from telemetry_marts.streaming.runner import StreamJob

DELIVERIES_DIR = "_deliveries"


def replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    batches: int = 3,
    in_place: bool = False,
) -> DataFrame:
    """Stream the job's feed in roughly ``batches`` micro-batches and return the job's result.

    After each stop, a new job instance resumes from the checkpoint with no in-memory state.

    Args:
        in_place: Stream directly from a Parquet directory, reading a subset of files per batch.
            By default, the job's input is first copied into deliveries, which works for any feed.
    """
    root = scratch_path(spark, "replay")
    static_inputs = job_class.static_inputs(spark, source)
    job_factory = partial(
        job_class, spark, root, settings or Settings.default(), **static_inputs
    )
    if in_place:
        input_dir = streamable_folder(spark, source, job_class.feed)
        _replay_folder(
            job_factory,
            input_dir,
            SharedPath(spark, input_dir).file_count() // batches + 1,
        )
    else:
        replay_deliveries(
            [job_factory], source, SharedPath(spark, root) / DELIVERIES_DIR, batches
        )
    return job_factory().read()


def replay_deliveries(
    job_factories: Sequence[Callable[[], StreamJob]],
    source: Source,
    base_dir: SharedPath,
    num_deliveries: int = 3,
) -> None:
    """Replay a feed to its jobs in the original arrival order, stopping them after each delivery.

    The feed is copied once, and all jobs read the same input directory. Deliveries are stored in
    ``base_dir``, so a second call resumes with those still pending.
    """
    jobs = [factory() for factory in job_factories]
    spark = jobs[0].spark
    pending_dir = base_dir / "pending"
    input_dir = base_dir / "inbox"

    def catch_up() -> None:
        run_concurrently(
            spark, lambda factory: factory().catch_up(str(input_dir)), job_factories
        )

    if not pending_dir.exists():
        staging_dir = base_dir / f"draft-{uuid.uuid4().hex[:12]}"
        _write_deliveries(
            jobs, read_feed(spark, source, jobs[0].feed), num_deliveries, staging_dir
        )
        staging_dir.move_to(pending_dir)
    elif input_dir.exists():
        catch_up()

    delivery_ids = [
        name.removeprefix("delivery=") for name in pending_dir.names("delivery=*")
    ]
    for delivery_id in sorted(delivery_ids, key=int):
        (pending_dir / f"delivery={delivery_id}").move_to(input_dir / delivery_id)
        catch_up()


def _replay_folder(
    job_factory: Callable[[], StreamJob], input_dir: str, files_per_batch: int
) -> None:
    """Replay a directory, restarting once during a long trigger interval after the first batch."""
    job = job_factory()
    stream_df = read_feed_stream(
        job.spark, input_dir, job.feed, files_per_batch=files_per_batch
    )
    query = job.start(stream_df, interval="1 day")
    try:
        while not query.awaitTermination(0.1) and query.lastProgress is None:
            continue
    finally:
        query.stop()
    job_factory().catch_up(input_dir, files_per_batch)


def _write_deliveries(
    jobs: Sequence[StreamJob],
    archive_df: DataFrame,
    num_deliveries: int,
    output_dir: SharedPath,
) -> None:
    """Write deliveries with rows clustered by consuming jobs, so scans skip irrelevant pages."""
    df = archive_df.filter(reduce(or_, (job.wants() for job in jobs)))
    df = df.withColumn("delivery", delivery_index(df, jobs[0].feed, num_deliveries))
    if len(jobs) > 1:
        job_bitmask = sum(
            flag(job.wants()) * 2**index for index, job in enumerate(jobs)
        )
        df = df.withColumn("audience", job_bitmask).sortWithinPartitions(
            "delivery", "audience"
        )
    columns = dict.fromkeys(column for job in jobs for column in job.columns)
    write_parquet(df.select(*columns, "delivery"), str(output_dir), "delivery")
