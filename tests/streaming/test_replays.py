"""Tests that every streaming job returns the same result when an archive is replayed in place."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from telemetry_marts import FeedError, read_feed
from telemetry_marts.registry import STREAM_JOBS, discover_batch_jobs
from telemetry_marts.streaming.replays import replay
from telemetry_marts.streaming.workspaces import WorkspaceAvailability
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def archive(spark, odd_feeds, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    feeds = {"raw_warehouses", *(job.feed for job in STREAM_JOBS.values())}
    for feed in feeds:
        read_feed(spark, odd_feeds, feed).repartition(8).write.parquet(
            str(archive_dir / feed)
        )
    return {feed: str(archive_dir / feed) for feed in feeds}


@pytest.fixture(scope="module")
def replayed_in_place(spark, archive):
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(replay, job, spark, archive, in_place=True)
            for name, job in STREAM_JOBS.items()
        }


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_in_place_replay_matches_expected_sql(replayed_in_place, odd_feeds, name):
    job = discover_batch_jobs()[STREAM_JOBS[name].result_name]
    assert_matches_sql(replayed_in_place[name].result(), job, odd_feeds)


@pytest.mark.parametrize("in_place", [True, False])
def test_replay_runs_multiple_batches_with_restart(spark, odd_feeds, archive, in_place):
    job_instances, inboxes = [], []

    class SpyJob(WorkspaceAvailability):
        def apply(self, df, batch):
            job_instances.append(self)
            super().apply(df, batch)

        def catch_up(self, inbox, files_per_batch=None):
            inboxes.append(inbox)
            super().catch_up(inbox, files_per_batch)

    result_df = replay(SpyJob, spark, archive, in_place=in_place)
    assert_matches_sql(result_df, discover_batch_jobs()[SpyJob.result_name], odd_feeds)
    assert job_instances[0] is not job_instances[1]
    assert (inboxes == [archive["raw_diagnostics"]]) == in_place


def test_in_place_replay_rejects_files_with_missing_column(spark, odd_feeds, tmp_path):
    log_dir = str(tmp_path / "log")
    read_feed(spark, odd_feeds, "raw_diagnostics").write.parquet(
        log_dir, partitionBy="category"
    )
    with pytest.raises(FeedError):
        replay(
            WorkspaceAvailability, spark, {"raw_diagnostics": log_dir}, in_place=True
        )
