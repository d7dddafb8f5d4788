"""Test reports on small inputs with hand-computed expected results. All data is synthetic."""

from datetime import date

import pytest

from telemetry_marts.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from telemetry_marts.reports import (
    costs,
    job_reliability,
    job_timing,
    lineage,
    outages,
    quality,
    regressions,
    warehouses,
)
from tests.comparing import collect_sorted_rows
from tests.feeds import AS_OF, FIXED_SETTINGS, at, log_event, make_source

NOON = at("2024-01-10 12:00")


def make_run_rows(*runs):
    return [{"job_id": 1, "run_id": index, **run} for index, run in enumerate(runs)]


def make_statement_rows(*statements):
    return [{"query_id": str(index), **row} for index, row in enumerate(statements)]


def make_busy_interval(start, minutes):
    return {
        "warehouse_id": "w",
        "start_time": start,
        "end_time": start + minutes * MINUTE,
    }


def test_cancelled_run_does_not_end_failure_episode(spark):
    results = ["FAILED", "CANCELED", "FAILED", "SUCCESS", "FAILED"]
    times = [NOON + index * HOUR for index in range(5)]
    runs = make_run_rows(
        *({"start_time": t, "result_state": r} for t, r in zip(times, results))
    )
    episodes_df = job_reliability.job_failure_episodes(
        spark, make_source(spark, raw_job_history=runs)
    )
    assert collect_sorted_rows(episodes_df) == [
        (1, 0, 2, times[0], times[2], times[3], 180.0),
        (1, 4, 1, times[4], times[4], None, None),
    ]


def test_run_is_on_schedule_up_to_ten_minutes_after_due_time(spark):
    delays = [0 * MINUTE, 10 * MINUTE + MICROSECOND, -MICROSECOND, 10 * MINUTE]
    starts = [
        at("2024-01-08 23:55") + week * 7 * DAY + delay
        for week, delay in enumerate(delays)
    ]
    source = make_source(
        spark,
        raw_jobs=[{"job_id": 1, "settings": {"schedule": {"cron": "0 55 23 ? * MON"}}}],
        raw_job_history=make_run_rows(
            *({"start_time": start, "trigger_type": "PERIODIC"} for start in starts)
        ),
    )
    assert collect_sorted_rows(
        job_timing.job_schedule_misses(spark, source).drop("cron")
    ) == [(1, True, 4, 2, at("2024-01-22 23:55"))]


def test_run_is_overdue_after_twice_job_baseline_duration(spark):
    successful_runs = [{"result_state": "SUCCESS", "duration_ms": 600_000}] * 5
    unfinished_runs = [{"start_time": AS_OF - minutes * MINUTE} for minutes in (20, 21)]
    source = make_source(
        spark, raw_job_history=make_run_rows(*successful_runs, *unfinished_runs)
    )
    assert collect_sorted_rows(job_timing.overdue_job_runs(spark, source)) == [
        (1, 6, AS_OF - 21 * MINUTE, 21.0, 10.0, "job")
    ]


@pytest.mark.parametrize(
    ("successes", "usual", "basis"), [(1, 10.0, "platform"), (0, None, "none")]
)
def test_stuck_run_is_overdue_when_job_has_no_successful_runs(
    spark, successes, usual, basis
):
    other_job_runs = [
        {"job_id": 2, "result_state": "SUCCESS", "duration_ms": 600_000}
    ] * successes
    source = make_source(
        spark,
        raw_job_history=make_run_rows({"start_time": AS_OF - DAY}, *other_job_runs),
    )
    assert collect_sorted_rows(job_timing.overdue_job_runs(spark, source)) == [
        (1, 0, AS_OF - DAY, 1440.0, usual, basis)
    ]


def test_detects_job_failure_rate_change_point(spark):
    runs = make_run_rows(
        *(
            {
                "start_time": NOON + day * DAY,
                "result_state": "FAILED" if failed else "SUCCESS",
            }
            for day in range(20)
            for failed in (day >= 12, day >= 12, day >= 12, day == 3)
        )
    )
    (shift,) = regressions.job_failure_rate_shifts(
        spark, make_source(spark, raw_job_history=runs)
    ).collect()
    assert (shift.shift_date, shift.failure_rate_since) == (date(2024, 1, 22), 0.75)
    assert shift.significant


def test_single_slow_outlier_is_not_flagged_as_regression(spark):
    baseline_ms = [90, 100, 110, 100]
    timings = {
        "slower": [baseline_ms, [290, 300, 310, 300]],
        "stalled": [baseline_ms, [90, 100, 110, 10**6]],
    }
    statements = make_statement_rows(
        *(
            {"query_text": f"{name} {ms}", "start_time": start, "duration_ms": ms}
            for name, periods in timings.items()
            for start, durations in zip((NOON, AS_OF - DAY), periods)
            for ms in durations
        )
    )
    source = make_source(spark, raw_query_history=statements)
    regressions_df = regressions.query_shape_regressions(spark, source).select(
        "shape", "regressed"
    )
    assert collect_sorted_rows(regressions_df) == [
        ("slower ?", True),
        ("stalled ?", False),
    ]


def test_statement_spanning_midnight_counts_on_both_days(spark):
    midnight = at("2024-01-11")
    statements = make_statement_rows(
        make_busy_interval(midnight - HOUR, 90),
        make_busy_interval(midnight + 30 * MINUTE, 10),
    )
    source = make_source(spark, raw_query_history=statements)
    assert collect_sorted_rows(
        warehouses.warehouse_peak_concurrency(spark, source)
    ) == [
        ("w", date(2024, 1, 10), 1, 1, midnight - HOUR, 3600.0),
        ("w", date(2024, 1, 11), 2, 1, midnight, 2400.0),
    ]


def test_warehouse_idle_time_after_each_burst_is_capped_by_auto_stop(spark):
    bursts = (
        make_busy_interval(NOON, 60),
        make_busy_interval(NOON + 75 * MINUTE, 15),
        make_busy_interval(NOON + 5 * HOUR, 30),
    )
    source = make_source(
        spark,
        raw_query_history=make_statement_rows(*bursts),
        raw_warehouses=[
            {"id": "w", "auto_stop_mins": 30},
            {"id": "nonstop", "auto_stop_mins": 0},
        ],
    )
    idle_df = costs.warehouse_idle_time(spark, source)
    assert collect_sorted_rows(
        idle_df.select("warehouse_id", "cold_starts", "busy_hours", "idle_hours")
    ) == [
        ("nonstop", 0, 0.0, 720.0),
        ("w", 2, 1.75, 1.25),
    ]


def test_idle_time_and_cold_starts_are_not_inferred_from_incomplete_data(spark):
    statements = make_statement_rows(
        {
            **make_busy_interval(FIXED_SETTINGS.lookback_start - HOUR, 120),
            "warehouse_id": "already busy",
        },
        {
            **make_busy_interval(FIXED_SETTINGS.lookback_start - HOUR, 45),
            "warehouse_id": "already waiting",
        },
        {"start_time": AS_OF - 5 * HOUR, "warehouse_id": "still busy"},
        {"start_time": NOON, "warehouse_id": "end lost"},
    )
    warehouse_rows = [
        {"id": row["warehouse_id"], "auto_stop_mins": 30} for row in statements
    ]
    warehouse_rows.append({"id": "unknown setting"})
    source = make_source(
        spark, raw_query_history=statements, raw_warehouses=warehouse_rows
    )
    idle_df = costs.warehouse_idle_time(spark, source).drop(
        "name", "auto_stop_mins", "idle_share"
    )
    assert collect_sorted_rows(idle_df) == [
        ("already busy", 0, 1.0, 0.5, 0),
        ("already waiting", 0, 0.0, 0.25, 0),
        ("end lost", 0, 0.0, 0.0, 1),
        ("still busy", 1, 5.0, 0.0, 0),
        ("unknown setting", None, 0.0, None, 0),
    ]


def test_outage_impact_counts_failures_in_half_open_interval(spark):
    checks = [
        (0, "Succeeded"),
        (1, "Unavailable"),
        (1, "Succeeded"),
        (2, "Unavailable"),
        (3, None),
    ]
    events = [
        log_event("Workspace", status, NOON + hour * HOUR) for hour, status in checks
    ]
    events += [
        log_event("Storage", "Failed", NOON + hour * HOUR)
        for hour in (0, 1, 2.5, 2.5, 3)
    ]
    impact_df = outages.workspace_outage_impact(
        spark, make_source(spark, raw_diagnostics=events)
    )
    assert collect_sorted_rows(impact_df) == [
        ("ws", NOON + HOUR, NOON + 3 * HOUR, 2, 120.0, 0, 2)
    ]


def test_unavailability_in_last_day_burns_error_budget(spark):
    events = [log_event("Workspace", "Succeeded", NOON)] * 198
    events += [
        log_event("Workspace", status, AS_OF - HOUR)
        for status in ("Unavailable", "Failed")
    ]
    budget_df = outages.workspace_error_budget(
        spark, make_source(spark, raw_diagnostics=events)
    )
    assert collect_sorted_rows(budget_df) == [
        ("ws", 200, 1, 0.5, pytest.approx(50), "burning")
    ]


def test_table_is_in_use_if_any_downstream_table_is_selected(spark):
    inserts = [
        ("staged", "raw"),
        ("report", "staged"),
        ("orphan", "staged"),
        ("loop", "loop"),
    ]
    queries = [
        f"INSERT INTO c.s.{target} SELECT * FROM c.s.{source}"
        for target, source in inserts
    ]
    statements = make_statement_rows(
        *(
            {
                "query_text": query,
                "statement_type": query.split()[0],
                "start_time": NOON,
            }
            for query in [
                *queries,
                "SELECT * FROM c.s.report",
                "DELETE FROM c.s.orphan",
            ]
        )
    )
    unread_df = lineage.lineage_unread_tables(
        spark, make_source(spark, raw_query_history=statements)
    )
    assert collect_sorted_rows(unread_df.select("table_name")) == [
        ("c.s.loop",),
        ("c.s.orphan",),
    ]


def test_select_without_statement_type_counts_as_table_read(spark):
    queries = [
        "INSERT INTO c.s.t VALUES (1)",
        "with recent as (Select * FROM c.s.t) TABLE recent",
    ]
    statements = make_statement_rows(
        *({"query_text": query, "start_time": NOON} for query in queries)
    )
    source = make_source(spark, raw_query_history=statements)
    assert lineage.lineage_unread_tables(spark, source).isEmpty()


def detect_volume_anomalies(spark, day_offsets):
    days = [FIXED_SETTINGS.lookback_start + offset * DAY for offset in day_offsets]
    weekdays = [day for day in days if day.weekday() < 5]
    events = [log_event("Audit", None, day) for day in days + weekdays * 9]
    return quality.feed_volume_anomalies(
        spark, make_source(spark, raw_diagnostics=events)
    )


def test_flags_abnormal_daily_volume_but_not_weekend_dips(spark):
    complete_days = [offset for offset in range(-7, 30) if offset not in (5, 6)]
    volumes_df = detect_volume_anomalies(spark, [*complete_days * 3, 6, *[7] * 4])
    assert collect_sorted_rows(
        volumes_df.filter("feed = 'raw_diagnostics' AND verdict != 'normal'")
    ) == [
        ("raw_diagnostics", date(2024, 1, 9), 0, 30.0, "empty"),
        ("raw_diagnostics", date(2024, 1, 10), 10, 30.0, "low"),
        ("raw_diagnostics", date(2024, 1, 11), 70, 30.0, "high"),
    ]


def test_empty_days_stay_flagged_throughout_long_outage(spark):
    assert collect_sorted_rows(
        detect_volume_anomalies(spark, range(10)).groupBy("feed", "verdict").count()
    ) == [
        ("raw_diagnostics", "empty", 20),
        ("raw_diagnostics", "new", 2),
        ("raw_diagnostics", "normal", 8),
        ("raw_job_history", "empty", 30),
        ("raw_query_history", "empty", 30),
    ]
