"""Check that a small batch's shuffle and write volume stays roughly constant as history grows."""

import pytest

from telemetry_marts.functions.times import DAY, MINUTE
from telemetry_marts.registry import STREAM_JOBS
from telemetry_marts.streaming.clusters import ClusterStateChanges
from telemetry_marts.streaming.landing import DiagnosticsLanding
from telemetry_marts.streaming.storage import StorageErrorAlerts
from telemetry_marts.streaming.workspaces import WorkspaceSilences
from tests.effort import measured
from tests.feeds import (
    AS_OF,
    FIXED_SETTINGS,
    make_feed_df,
    make_listing_line,
    log_event,
    make_source,
)

# These two jobs store one row per workspace interval or cluster state, not one per event.
PER_ENTITY_STATE_JOBS = (ClusterStateChanges, WorkspaceSilences)
JOBS = {
    name: job for name, job in STREAM_JOBS.items() if job not in PER_ENTITY_STATE_JOBS
}


def generate_synthetic_rows(feed, indices):
    """Yield rows with distinct keys for each index, all on the same day."""
    for n in indices:
        time = AS_OF - DAY + n % 1400 * MINUTE
        name = f"made-up {n}"
        if feed == "raw_query_history":
            yield {
                "query_id": name,
                "user_email": name,
                "warehouse_id": name,
                "start_time": time,
            }
        elif feed == "raw_listing_lines":
            yield make_listing_line(n, "job_runs", time, run_id=n, job_id=n)
        else:
            properties = dict.fromkeys(
                ("ClusterId", "request_id", "storage_account_name"), name
            )
            for category in ("Clusters", "Storage", "Workspace"):
                yield log_event(category, "Failed", time, name, **properties)


@pytest.mark.parametrize("name", JOBS)
def test_batch_cost_is_independent_of_history_size(
    spark, tmp_path, large_cluster, name
):
    job_class = JOBS[name]
    static_inputs = job_class.static_inputs(spark, make_source(spark))

    def measure_batch_cost(history_size):
        job = job_class(
            spark, str(tmp_path / f"job{history_size}"), FIXED_SETTINGS, **static_inputs
        )
        input_dir = str(tmp_path / f"inbox{history_size}")
        make_feed_df(
            spark, job.feed, generate_synthetic_rows(job.feed, range(history_size))
        ).write.parquet(input_dir)
        job.catch_up(input_dir)
        batch_df = make_feed_df(
            spark,
            job.feed,
            generate_synthetic_rows(job.feed, [*range(10), *range(9990, 10_000)]),
        )
        batch_df.write.parquet(input_dir, mode="append")
        with measured(spark, tmp_path / f"events{history_size}") as metrics:
            job.catch_up(input_dir)
        return metrics["shuffled"] + metrics["written"]

    assert 0 < measure_batch_cost(5000) <= 1.2 * measure_batch_cost(500) < 500


def test_windows_without_errors_are_shuffled_once(spark, tmp_path, large_cluster):
    job = StorageErrorAlerts(spark, str(tmp_path / "job"), FIXED_SETTINGS)
    input_dir = str(tmp_path / "inbox")
    attempts = [
        *(("Succeeded", f"made-up {n}") for n in range(1000)),
        *[("Failed", "down")] * 3,
    ]
    events = [
        log_event("Storage", status, AS_OF, storage_account_name=name)
        for status, name in attempts
    ]
    make_feed_df(spark, job.feed, events).write.parquet(input_dir)
    with measured(spark, tmp_path / "events") as metrics:
        job.catch_up(input_dir)
    assert metrics["shuffled"] < 1100 and job.read().count() == 2


def test_landing_does_not_scan_data_from_other_hours(spark, tmp_path):
    job = DiagnosticsLanding(spark, str(tmp_path / "job"), FIXED_SETTINGS)
    input_dir = str(tmp_path / "inbox")
    for batch_id, minutes in enumerate([[5], range(200, 1200), [5, 1300]]):
        make_feed_df(
            spark, job.feed, generate_synthetic_rows(job.feed, minutes)
        ).write.parquet(input_dir, mode="append")
        with measured(spark, tmp_path / f"events{batch_id}") as metrics:
            job.catch_up(input_dir)
    assert metrics["read"] < 100 and job.read().count() == 3 * 1002
