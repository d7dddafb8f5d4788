"""Tests that a late batch corrects the results a streaming job has already published."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from telemetry_marts import MartsError
from telemetry_marts.functions.times import DAY, HOUR, MICROSECOND, MINUTE, WEEK
from telemetry_marts.layers.bronze import monitor_clusters
from telemetry_marts.streaming.clusters import ClusterMonitor, ClusterStartups
from telemetry_marts.streaming.collector import CollectorLag
from telemetry_marts.streaming.jobs import JobMetrics
from telemetry_marts.streaming.landing import DiagnosticsLanding
from telemetry_marts.streaming.statements import UserSessions
from telemetry_marts.streaming.storage import StorageErrorAlerts
from telemetry_marts.streaming.workspaces import WorkspaceSilences
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    AS_OF,
    FIXED_SETTINGS,
    make_arrow_feed,
    at,
    make_feed_df,
    make_listing_line,
    log_event,
)

# Saved tables are partitioned by week, so rows around this timestamp span two partitions.
MONDAY = at("2024-01-22")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, root, tmp_path):
    """Provide a helper that appends rows to the inbox, restarts the job and returns its result."""

    def append_and_run(job_class, *rows):
        inbox = str(tmp_path / "inbox")
        make_feed_df(spark, job_class.feed, rows).write.mode("append").parquet(inbox)
        job = job_class(spark, root, FIXED_SETTINGS)
        job.catch_up(inbox)
        return collect_sorted_rows(job.read())

    return append_and_run


def test_late_event_with_earlier_start_changes_matched_outcome(deliver):
    def make_event(status, timestamp):
        return log_event("Clusters", status, timestamp, ClusterId="c", request_id="r")

    outcomes = make_event("Failed", MONDAY + MINUTE), make_event(
        "Succeeded", MONDAY + 3 * WEEK
    )
    assert deliver(ClusterStartups, *outcomes) == []
    assert deliver(ClusterStartups, make_event("Started", MONDAY + 3 * WEEK)) == [
        ("c", "r", MONDAY + 3 * WEEK, "Succeeded", MONDAY + 3 * WEEK, 0.0)
    ]
    assert deliver(ClusterStartups, make_event("Started", MONDAY - MINUTE)) == [
        ("c", "r", MONDAY - MINUTE, "Failed", MONDAY + MINUTE, 120.0)
    ]


def test_late_statement_merges_two_sessions(deliver):
    def make_statement(minutes):
        start = MONDAY + minutes * MINUTE
        return {
            "query_id": str(minutes),
            "user_email": "made-up user",
            "start_time": start,
        }

    assert len(deliver(UserSessions, make_statement(-20), make_statement(40))) == 2
    assert deliver(UserSessions, make_statement(10), make_statement(40)) == [
        ("made-up user", MONDAY - 20 * MINUTE, MONDAY + 40 * MINUTE, 3, 0, 0)
    ]


def test_late_successes_retract_alert(deliver):
    def make_event(status):
        return log_event("Storage", status, MONDAY, storage_account_name="st")

    assert deliver(StorageErrorAlerts, *[make_event("Failed")] * 3) == [
        ("st", MONDAY - 5 * MINUTE, 3, 3),
        ("st", MONDAY, 3, 3),
    ]
    assert deliver(StorageErrorAlerts, *[make_event("Succeeded")] * 4) == []


def test_late_check_shortens_silence_interval(deliver):
    def make_check(hours_ago):
        return log_event("Workspace", "Succeeded", AS_OF - hours_ago * HOUR)

    assert deliver(WorkspaceSilences, make_check(20)) == [
        ("ws", AS_OF - 20 * HOUR, None, 20.0)
    ]
    assert deliver(WorkspaceSilences, make_check(6), make_check(14)) == [
        ("ws", AS_OF - 14 * HOUR, AS_OF - 6 * HOUR, 8.0)
    ]


def test_job_metrics_count_only_latest_run_state(deliver):
    def make_run_record(day, job_id, result_state):
        run = {"run_id": 1, "job_id": job_id, "state": {"result_state": result_state}}
        return make_listing_line(day, "job_runs", AS_OF + day * DAY, **run)

    assert deliver(JobMetrics, make_run_record(1, None, None)) == [
        (None, 1, 0, 0, 1, None)
    ]
    assert deliver(JobMetrics, make_run_record(3, 7, "FAILED")) == [
        (7, 1, 0, 1, 0, None)
    ]
    assert deliver(JobMetrics, make_run_record(2, 7, None)) == [(7, 1, 0, 1, 0, None)]


def test_cluster_rollup_excludes_days_outside_lookback(spark, deliver, root):
    timestamps = (FIXED_SETTINGS.lookback_start, AS_OF)
    events = [log_event("Clusters", "Failed", ts, ClusterId="c") for ts in timestamps]
    assert deliver(ClusterMonitor, *events) == [("c", "ws", 2, 0, 2, AS_OF)]
    next_day_job = ClusterMonitor(spark, root, FIXED_SETTINGS.days_earlier(-1))
    assert collect_sorted_rows(next_day_job.read()) == [("c", "ws", 1, 0, 1, AS_OF)]


def test_cluster_rollup_matches_batch_when_as_of_is_noon(spark, deliver, root):
    noon_settings = replace(FIXED_SETTINGS, as_of=AS_OF + 36 * HOUR)
    timestamps = [
        noon_settings.lookback_start + offset
        for offset in (-MICROSECOND, 0 * HOUR, 12 * HOUR, WEEK)
    ]
    events = [log_event("Clusters", "Failed", ts, ClusterId="c") for ts in timestamps]
    deliver(ClusterMonitor, *events)
    batch_rows = collect_sorted_rows(
        monitor_clusters(make_feed_df(spark, "raw_diagnostics", events), noon_settings)
    )
    assert (
        collect_sorted_rows(ClusterMonitor(spark, root, noon_settings).read())
        == batch_rows
    )
    assert batch_rows == [("c", "ws", 3, 0, 3, timestamps[-1])]


def test_collector_lag_includes_late_and_misdated_files(deliver):
    def make_event(received_at):
        return {
            **log_event("Audit", None, received_at - 2 * HOUR),
            "time_received": received_at,
        }

    received_times = [at("2999-01-01"), AS_OF, AS_OF - 30 * DAY, at("1960-01-01")]
    *_, hourly_rows = (deliver(CollectorLag, make_event(ts)) for ts in received_times)
    assert hourly_rows == [
        (ts, "Audit", 1, 1, 7200.0, 7200.0) for ts in sorted(received_times)
    ]


def test_landing_deduplicates_and_quarantines_null_timestamps(spark, deliver, root):
    event = log_event("Audit", None, AS_OF, resource=None)
    deliver(DiagnosticsLanding, event, log_event("Audit", "untimed", None))
    assert (
        len(deliver(DiagnosticsLanding, {**event, "time_received": AS_OF + 90 * DAY}))
        == 1
    )
    quarantine_df = DiagnosticsLanding(spark, root, FIXED_SETTINGS).quarantine.read()
    assert collect_sorted_rows(quarantine_df.select("status_s")) == [("untimed",)]


def test_file_is_ingested_regardless_of_modification_time(deliver, tmp_path):
    deliver(DiagnosticsLanding, log_event("Audit", None, AS_OF))
    restored_path = tmp_path / "inbox" / "restored.parquet"
    pq.write_table(
        make_arrow_feed("raw_diagnostics", [log_event("Audit", None, MONDAY)]),
        restored_path,
    )
    os.utime(restored_path, (MONDAY.timestamp(), MONDAY.timestamp()))
    assert len(deliver(DiagnosticsLanding)) == 2


def test_job_rejects_existing_tables_without_its_checkpoint(deliver):
    deliver(DiagnosticsLanding, log_event("Clusters", "Failed", AS_OF))
    with pytest.raises(MartsError, match="no progress of monitor-clusters"):
        deliver(ClusterMonitor)
