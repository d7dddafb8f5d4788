"""Test the layers' business rules on small inputs with hand-computed expected results."""

from dataclasses import replace

import pytest

from telemetry_marts.functions.times import DAY, HOUR, MICROSECOND
from telemetry_marts.plans.single_tables import job_health_view
from telemetry_marts.plans.tables import derive_table
from tests.comparing import collect_sorted_rows
from tests.feeds import AS_OF, FIXED_SETTINGS, epoch_ms, log_event, make_source


def cluster(cluster_id, state, lifetime=None):
    times = {"start_time": epoch_ms(AS_OF), "terminated_time": 0}
    if lifetime:
        times["terminated_time"] = epoch_ms(AS_OF + lifetime)
    return {"cluster_id": cluster_id, "state": state, **times}


def run(job_id, result_state, minutes=None):
    times = {
        "start_time": 1_000,
        "end_time": 1_000 + minutes * 60_000 if minutes else 0,
    }
    return {
        "run_id": 1,
        "job_id": job_id,
        "state": {"result_state": result_state},
        **times,
    }


def test_infra_health_has_one_row_per_cluster_resource_and_drops_unknown_clusters(
    spark,
):
    events = [("a", "r1", "Succeeded")] * 2 + [
        ("a", "r1", "Failed"),
        ("a", "r2", "Started"),
    ]
    source = make_source(
        spark,
        raw_clusters=[
            cluster("a", "ERROR", 2 * HOUR),
            cluster("b", "TERMINATED", 5 * HOUR),
            cluster("c", "error"),
        ],
        raw_diagnostics=[
            log_event("Clusters", status, AS_OF, resource_id, ClusterId=cluster_id)
            for cluster_id, resource_id, status in [
                *events,
                ("unknown", "r1", "Failed"),
            ]
        ],
    )
    health_df = derive_table(spark, source, "infra_health", FIXED_SETTINGS)
    assert collect_sorted_rows(
        health_df.select("cluster_id", "resource_id", "monitor_startup_attempts")
    ) == [
        ("a", "r1", 3),
        ("a", "r2", 1),
        ("b", None, None),
        ("c", None, None),
    ]
    assert collect_sorted_rows(
        derive_table(spark, source, "infra_metrics", FIXED_SETTINGS)
    ) == [(0.5, 1, 3.0, 2)]


@pytest.fixture
def runs_and_jobs(spark):
    runs = [
        run(1, "SUCCESS", 1),
        run(1, "FAILED", 3),
        run(1, "CANCELED"),
        run(2, "FAILED", 4),
    ]
    jobs = [{"job_id": 1, "settings": {"name": "load"}}, {"job_id": 3}]
    return make_source(
        spark, raw_job_runs=[*runs, run(None, None), run(None, None)], raw_jobs=jobs
    )


def test_job_metrics_keep_orphan_runs_and_drop_jobs_without_runs(spark, runs_and_jobs):
    assert collect_sorted_rows(
        derive_table(spark, runs_and_jobs, "pipeline_metrics", FIXED_SETTINGS)
    ) == [
        (None, None, 2, 0, 0, None),
        (1, "load", 3, 1, 1, 2.0),
        (2, None, 1, 0, 1, 4.0),
    ]


def test_job_health_view_repeats_totals_for_every_run(spark, runs_and_jobs):
    assert collect_sorted_rows(job_health_view(spark, runs_and_jobs)) == [
        *[(None, None, None, None, 2, 0, None)] * 2,
        *[
            (1, "load", "ACTIVE", result, 3, 1, 2.0)
            for result in ("CANCELED", "FAILED", "SUCCESS")
        ],
        (2, None, None, "FAILED", 1, 1, 4.0),
    ]


def test_lookback_start_is_inclusive_and_slow_threshold_is_exclusive(spark):
    cutoff = FIXED_SETTINGS.lookback_start
    timings = [(cutoff, 30_000), (AS_OF + DAY, 30_001), (AS_OF, None)]
    timings += [(cutoff - MICROSECOND, 10**9), (None, 10**9)]
    statements = [
        {"query_id": "q", "start_time": time, "duration_ms": ms} for time, ms in timings
    ]
    source = make_source(spark, raw_query_history=statements)

    def collect_metrics(settings):
        return collect_sorted_rows(
            derive_table(spark, source, "query_performance_metrics", settings)
        )

    assert collect_metrics(FIXED_SETTINGS) == [(30_000.5, 1, 3)]
    assert collect_metrics(
        replace(FIXED_SETTINGS, lookback_days=1, slow_ms=40_000)
    ) == [(30_001.0, 0, 2)]
    assert collect_metrics(FIXED_SETTINGS.days_earlier(-99)) == [(None, None, 0)]


def test_table_is_stale_only_if_last_access_is_known_and_before_cutoff(spark):
    access_times = [
        FIXED_SETTINGS.stale_before,
        FIXED_SETTINGS.stale_before - MICROSECOND,
        None,
    ]
    tables = [
        {"catalog_name": "core", "table_type": table_type, "last_access_time": time}
        for table_type in ("BASE TABLE", "VIEW")
        for time in access_times
    ]
    metrics_df = derive_table(
        spark,
        make_source(spark, raw_tables=tables),
        "data_product_metrics",
        FIXED_SETTINGS,
    )
    assert collect_sorted_rows(metrics_df) == [("core", 3, 1)]


@pytest.mark.parametrize(
    ("states", "active"), [(["ACTIVE"], 1), (["ACTIVE", "RUNNING"], 2)]
)
def test_active_states_are_configurable(spark, states, active):
    pipeline_states = ("ACTIVE", "active", "RUNNING", None)
    pipelines = [{"pipeline_id": "p", "state": state} for state in pipeline_states]
    source = make_source(spark, raw_dlt_definitions=pipelines)
    metrics_df = derive_table(
        spark, source, "dlt_metrics", replace(FIXED_SETTINGS, active_states=states)
    )
    assert collect_sorted_rows(metrics_df) == [("p", None, 4, active)]
