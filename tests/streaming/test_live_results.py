"""Tests that results are published by name, atomically per batch, and retained for readers."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from telemetry_marts import MartsError
from telemetry_marts.expected import load_expected_sql
from telemetry_marts.functions.times import DAY, HOUR
from telemetry_marts.registry import discover_batch_jobs
from telemetry_marts.sinks.publishing import LiveResults
from telemetry_marts.sources.feeds import read_feed_stream
from telemetry_marts.streaming.live_results import describe_results, load_live_results
from telemetry_marts.streaming.workspaces import (
    WorkspaceAvailability,
    WorkspaceSilences,
)
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.feeds import AS_OF, FIXED_SETTINGS, make_feed_df, log_event, write_feeds
from tests.sessions import session_conf

SILENCES_RESULT_NAME = WorkspaceSilences.result_name


@pytest.fixture
def results(spark, tmp_path):
    return LiveResults(
        spark, str(tmp_path / "live results"), f"live_{uuid.uuid4().hex}"
    )


@pytest.fixture
def reader(spark, results):
    return LiveResults(spark.newSession(), str(results.root), results.namespace)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver_check(spark, inbox):
    def append_check(days_ago):
        check = log_event("Workspace", "Succeeded", AS_OF - days_ago * DAY)
        make_feed_df(spark, "raw_diagnostics", [check]).write.parquet(
            inbox, mode="append"
        )

    return append_check


def test_running_job_publishes_each_batch_and_keeps_old_snapshots_readable(
    spark, results, reader, inbox, deliver_check
):
    job = results.open(WorkspaceSilences, FIXED_SETTINGS)
    view = f"{results.namespace}.{SILENCES_RESULT_NAME}"
    query = job.start(
        read_feed_stream(spark, inbox, job.feed), interval="50 milliseconds"
    )
    try:
        snapshots = [reader.spark.table(view)]
        for days_ago in (1, 2, 3, 4):
            deliver_check(days_ago)
            query.processAllAvailable()
            snapshots.append(reader.spark.table(view))
    finally:
        query.stop()
    assert [df.count() for df in snapshots] == [0, 1, 2, 3, 4]
    assert collect_sorted_rows(snapshots[1]) == [("ws", AS_OF - DAY, None, DAY / HOUR)]


def test_uncommitted_batch_is_not_visible(results, reader, inbox, deliver_check):
    class CrashingJob(WorkspaceSilences):
        def apply(self, df, batch):
            super().apply(df, batch)
            raise ConnectionError("crash made up for the test")

    deliver_check(1)
    with pytest.raises(StreamingQueryException):
        results.open(CrashingJob, FIXED_SETTINGS).catch_up(inbox)
    job = results.open(WorkspaceSilences, FIXED_SETTINGS)
    assert reader.read(SILENCES_RESULT_NAME).isEmpty()
    job.catch_up(inbox)
    assert reader.read(SILENCES_RESULT_NAME).count() == 1


def test_all_results_match_expected_sql_after_rerun(spark, results, odd_feeds):
    for _ in range(2):
        load_live_results(results, odd_feeds, FIXED_SETTINGS)
    # An empty namespace simulates a session that does not share a catalog with the jobs.
    reader = LiveResults(
        spark.newSession(), str(results.root), f"{results.namespace}_reader"
    )
    reader.register()

    conn = connect_duckdb(odd_feeds)
    expected_summaries = []
    for name in reader.names():
        expected = conn.sql(
            load_expected_sql(discover_batch_jobs()[name])
        ).to_arrow_table()
        assert_same_rows(reader.spark.table(f"{reader.namespace}.{name}"), expected)
        timestamps = next(
            (c.to_pylist() for c in expected.columns if "timestamp" in str(c.type)), []
        )
        latest = max(filter(None, timestamps), default=None)
        expected_summaries.append(
            (name, expected.num_rows, ",".join(expected.column_names), latest)
        )
    assert (
        len(expected_summaries) == 14
        and collect_sorted_rows(describe_results(reader)) == expected_summaries
    )


def test_jobs_share_staged_feed_unless_they_have_an_existing_copy(
    spark, results, tmp_path
):
    root = tmp_path / "live results"
    checks = [log_event("Workspace", "Succeeded", AS_OF - DAY)]
    existing_job = results.open(WorkspaceAvailability, FIXED_SETTINGS)
    job_staging_dir = root / existing_job.result_name / "_deliveries"
    (job_staging_dir / "pending").mkdir(parents=True)
    make_feed_df(spark, existing_job.feed, checks).write.parquet(
        str(job_staging_dir / "inbox" / "0")
    )
    existing_job.catch_up(str(job_staging_dir / "inbox"))

    load_live_results(
        results,
        write_feeds(tmp_path / "feeds", {existing_job.feed: checks}),
        FIXED_SETTINGS,
    )
    assert set(root.rglob("_deliveries")) == {job_staging_dir, root / "_deliveries"}
    assert collect_sorted_rows(
        results.read(existing_job.result_name).select("uptime_checks")
    ) == [(1,)]
    non_empty_df = (
        describe_results(results)
        .filter("row_count > 0")
        .select("result_name", "row_count")
    )
    names = (
        "stream_diagnostics_landing",
        existing_job.result_name,
        SILENCES_RESULT_NAME,
    )
    assert collect_sorted_rows(non_empty_df) == [(name, 1) for name in names]


def test_job_preserves_caller_session_conf(spark, results, inbox, deliver_check):
    conf_key = "spark.sql.parquet.outputTimestampType"
    with session_conf(spark, {conf_key: "INT96"}):
        deliver_check(1)
        results.open(WorkspaceSilences, FIXED_SETTINGS).catch_up(inbox)
        assert (
            spark.conf.get(conf_key) == "INT96"
            and results.read(SILENCES_RESULT_NAME).count() == 1
        )


def test_rejects_namespace_owned_by_another_root(spark, results, tmp_path):
    with pytest.raises(MartsError, match="belongs to someone else"):
        LiveResults(spark, str(tmp_path / "elsewhere"), results.namespace)
