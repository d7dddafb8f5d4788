"""Test report boundary conditions against hand-computed results.

All names, email addresses and text are synthetic. Rows are written twice for every feed that
allows duplicates, so each case also checks whether the report counts duplicates.
"""

from datetime import date

import pytest

from telemetry_marts.functions.times import DAY, HOUR, MAX_EPOCH_MS, MICROSECOND, MINUTE
from telemetry_marts.registry import discover_batch_jobs
from tests.comparing import collect_sorted_rows
from tests.feeds import AS_OF, FIXED_SETTINGS, at, epoch_ms, log_event, write_feeds

NOON = at("2024-01-10 12:00")
START = FIXED_SETTINGS.lookback_start
STALE = FIXED_SETTINGS.stale_before
UNIQUE_KEY_FEEDS = ("raw_clusters", "raw_warehouses", "raw_tables")


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **feeds):
        for feed, key in (
            ("raw_job_history", "run_id"),
            ("raw_query_history", "query_id"),
        ):
            numbered_rows = enumerate(feeds.get(feed, []), 10)
            feeds[feed] = [
                {key: n if key == "run_id" else f"q{n}", **row}
                for n, row in numbered_rows
            ]
        duplicated_feeds = {
            feed: rows * (1 if feed in UNIQUE_KEY_FEEDS else 2)
            for feed, rows in feeds.items()
        }
        return collect_sorted_rows(
            discover_batch_jobs()[name](spark, write_feeds(tmp_path, duplicated_feeds))
        )

    return run_report


def run(result, start=NOON, job=1, **fields):
    return {"job_id": job, "result_state": result, "start_time": start, **fields}


def listed_run(run_id, result=None, minutes=None, **fields):
    times = (
        {"start_time": 1, "end_time": 1 + minutes * 60_000}
        if minutes
        else {"end_time": 0}
    )
    return {"run_id": run_id, "state": {"result_state": result}, **times, **fields}


def statement(text=None, start=NOON, **fields):
    return {"query_text": text, "start_time": start, **fields}


def make_lineage_statements(edges, **fields):
    """Build one INSERT statement per lineage edge, where 'ab' means source a and target b."""
    texts = (
        f"INSERT INTO c.s.{target} SELECT * FROM c.s.{source}"
        for source, target in edges.split()
    )
    return [statement(text, **fields) for text in texts]


def table(name, table_type="BASE TABLE", **fields):
    return {
        "catalog_name": "c",
        "schema_name": "s",
        "table_name": name,
        "table_type": table_type,
        **fields,
    }


def test_job_failure_trend_uses_seven_calendar_day_window(report):
    runs = [run("FAILED"), run("failed", NOON + 6 * DAY), run("FAILED", NOON + 7 * DAY)]
    assert report(
        "job_failure_trend", raw_job_history=[*runs, run("FAILED", None)]
    ) == [
        (1, date(2024, 1, 10), 1, 1, 1, 1, 1.0),
        (1, date(2024, 1, 16), 1, 0, 2, 1, 0.5),
        (1, date(2024, 1, 17), 1, 1, 2, 1, 0.5),
    ]


def test_jobs_without_recent_success_are_classified_by_reason(report):
    stale_time = STALE - MICROSECOND
    jobs = [
        {"job_id": n, "settings": {"name": name}}
        for n, name in zip((1, 2, 3, 3, 4), "abcZd")
    ]
    runs = [
        run("SUCCESS", STALE),
        run("SUCCESS", stale_time, 2),
        run("SUCCESS", None, 4),
    ]
    runs += [run("SUCCESS", stale_time, 3), run("FAILED", STALE, 3)]
    assert report(
        "jobs_without_recent_success", raw_jobs=jobs, raw_job_history=runs
    ) == [
        (2, "b", "not_running", 0, stale_time, stale_time),
        (3, "c", "not_succeeding", 1, STALE, stale_time),
        (4, "d", "never_ran", 0, None, None),
    ]


def test_job_retry_cost_counts_duplicates_and_unfinished_retries(report):
    runs = [
        listed_run(1, "FAILED", 30),
        listed_run(2, "SUCCESS", 10, attempt_number=1),
        listed_run(3, attempt_number=2),
        listed_run(4, "SUCCESS", 5, job_id=7, attempt_number=0),
    ]
    assert report("job_retry_cost", raw_job_runs=runs) == [
        (None, 6, 4, 2, 2, 20.0, 0.25)
    ]


def test_job_limit_breaches_use_highest_limit(report):
    limits = [(1, 30, 1), (1, 60, None), (2, 0, 1), (3, 5, 1)]
    jobs = [
        {
            "job_id": job,
            "settings": {"timeout_seconds": seconds, "max_concurrent_runs": max_runs},
        }
        for job, seconds, max_runs in limits
    ]
    run_specs = [(1, 0, 60_000), (1, 1, 59_999), (2, 0, 10**9), (2, 0.5, 1), (4, 0, 1)]
    runs = [
        run(
            None,
            NOON + hour * HOUR,
            job,
            end_time=NOON + (hour + 1) * HOUR,
            duration_ms=ms,
        )
        for job, hour, ms in run_specs
    ]
    assert report("job_limit_breaches", raw_jobs=jobs, raw_job_history=runs) == [
        (1, 60, 1, 2, 1, 1, False),
        (2, 0, 1, 2, 0, 2, True),
    ]


def test_job_duration_anomalies_strictly_exceed_five_deviations(report):
    durations = {
        1: [1, 90, 90, 90, 100, 100, 110, 110, 150, 151],
        2: [5] * 9 + [6],
        3: [5] * 8 + [0, 900],
    }
    runs = [
        run("SUCCESS", job=job, duration_ms=ms)
        for job in durations
        for ms in durations[job]
    ]
    assert report("job_duration_anomalies", raw_job_history=runs) == [
        (1, 19, 151, 100.0, 10.0, 5.1),
        (2, 29, 6, 5.0, 0.0, None),
    ]


def test_job_duration_trend_requires_five_distinct_days(report):
    runs = [
        run(
            "SUCCESS",
            AS_OF - days_ago * DAY,
            job,
            duration_ms=(20 - 2 * days_ago) * 60_000,
        )
        for job, day_offsets in ((1, [1, 2, 3, 4, 9]), (2, [1, 2, 3, 4, 4]))
        for days_ago in day_offsets
    ]
    trend = report(
        "job_duration_trend", raw_job_history=[*runs, run("FAILED", duration_ms=5)]
    )
    assert trend == [(1, 5, pytest.approx(2), pytest.approx(20))]


def test_failure_signatures_mask_literals_and_combine_job_and_query_errors(report):
    runs = [
        run("FAILED", error_message="Disk 12 of 'a'  is full\n at frame 3"),
        run("FAILED", None, 2),
        run("TIMEDOUT", error_message="not a failure"),
    ]
    queries = [
        statement(start=AS_OF, error_message="DISK 7 of 'b 2' is full"),
        statement(),
    ]
    assert report(
        "failure_signatures", raw_job_history=runs, raw_query_history=queries
    ) == [
        ("", 1, 0, 1, None, None),
        ("disk # of ? is full", 1, 1, 1, NOON, AS_OF),
    ]


def test_dlt_update_health_uses_latest_update_across_all_lists(report):
    earliest, tied, latest = (
        {"update_id": name, "state": state, "creation_time": time}
        for name, state, time in (
            ("z", "FAILED", None),
            ("a", "FAILED", 2),
            ("b", "RUNNING", 2),
        )
    )
    pipelines = [
        {"pipeline_id": "p", "cluster_id": cluster, "latest_updates": updates}
        for cluster, updates in (
            ("c", [latest, None, earliest]),
            ("c", [tied, earliest]),
            (None, []),
        )
    ]
    clusters = [{"cluster_id": "c", "state": "ERROR"}]
    assert report(
        "dlt_update_health", raw_dlt_definitions=pipelines, raw_clusters=clusters
    ) == [
        ("p", None, 0, 0, None, None, None),
        ("p", "c", 3, 2, "b", "RUNNING", "ERROR"),
    ]


def test_run_source_reconciliation_reports_first_mismatch(report):
    listing = [
        listed_run(1),
        listed_run(10),
        *(listed_run(n, "FAILED", 1) for n in (11, 12)),
    ]
    history = [run(None), run("failed"), run("FAILED"), run("SUCCESS", duration_ms=5)]
    assert report(
        "run_source_reconciliation", raw_job_runs=listing, raw_job_history=history
    ) == [
        (1, "listing_only", None, None, None, None),
        (11, "result_differs", "FAILED", "failed", 60_000, None),
        (12, "duration_differs", "FAILED", "FAILED", 60_000, None),
        (13, "history_only", None, "SUCCESS", None, 5),
    ]


def test_job_change_impact_assigns_run_at_change_time_to_new_version(report):
    settings = [
        None,
        {},
        {"name": "a", "timeout_seconds": 5},
        {"name": "A", "timeout_seconds": 5},
    ]
    polls = [
        {"job_id": 1, "polled_at": NOON + day * DAY, "settings": values}
        for day, values in enumerate(settings)
    ]
    runs = [
        run("FAILED", NOON - MICROSECOND),
        run("SUCCESS", NOON, duration_ms=60_000),
        run("FAILED", NOON + 2 * DAY - MICROSECOND),
        run("FAILED", NOON + 2 * DAY, duration_ms=-30_000),
    ]
    assert report("job_change_impact", raw_job_polls=polls, raw_job_history=runs) == [
        (1, NOON + 2 * DAY, "name,timeout_seconds", 2, 1, 0.5, 1.0, 1.0, -0.5),
        (1, NOON + 3 * DAY, "name", 1, 0, 1.0, None, -0.5, None),
    ]


def test_cluster_reliability_counts_each_cluster_once_per_grouping_set(report):
    clusters = [
        {
            "cluster_id": "a",
            "node_type_id": "small",
            "spark_version": "v1",
            "state": "ERROR",
        },
        {"cluster_id": "b", "node_type_id": "small", "state": "error"},
    ]
    events = [
        log_event("Clusters", "Failed", START, "ws1", ClusterId="a"),
        log_event("Clusters", "Started", NOON, "ws2", ClusterId="a"),
        log_event("Clusters", "Failed", START - MICROSECOND, ClusterId="b"),
        log_event("Clusters", "Failed", NOON, ClusterId="unlisted"),
    ]
    assert report(
        "cluster_reliability_by_config", raw_clusters=clusters, raw_diagnostics=events
    ) == [
        ("all", None, None, 2, 1, 4, 2, 0.5),
        ("both", "small", None, 1, 0, 0, 0, None),
        ("both", "small", "v1", 1, 1, 4, 2, 0.5),
        ("node_type", "small", None, 2, 1, 4, 2, 0.5),
        ("version", None, None, 1, 0, 0, 0, None),
        ("version", None, "v1", 1, 1, 4, 2, 0.5),
    ]


def test_cluster_failure_reasons_keep_failures_without_a_reason(report):
    quota = {"operation": "start", "reason": "QUOTA"}
    events = [
        log_event("Clusters", "Failed", START, "ws1", ClusterId="a", **quota),
        log_event("Clusters", "Failed", NOON, "ws2", ClusterId="a", **quota),
        log_event("Clusters", "Failed", START - MICROSECOND, ClusterId="b", **quota),
        log_event("Clusters", "Succeeded", NOON, ClusterId="c", **quota),
        log_event("Clusters", "Failed", NOON, None),
    ]
    assert report("cluster_failure_reasons", raw_diagnostics=events) == [
        ("", "", 2, 0, 0, NOON, NOON),
        ("start", "QUOTA", 4, 1, 2, START, NOON),
    ]


def test_cluster_source_coverage_excludes_clusters_in_all_three_sources(report):
    events = [
        log_event("Clusters", "Failed", START, ClusterId=name)
        for name in ("all", "ALL", "")
    ]
    events += [log_event("Audit", None, NOON, ClusterId="quiet")]
    clusters = [{"cluster_id": "all"}, {"cluster_id": "quiet"}]
    feeds = {
        "raw_clusters": clusters,
        "raw_cluster_metadata": clusters,
        "raw_diagnostics": events,
    }
    assert report("cluster_source_coverage", **feeds) == [
        ("ALL", False, False, 2, 2),
        ("quiet", True, True, 0, 0),
    ]


def test_idle_running_clusters_require_over_two_hours_of_inactivity(report):
    clusters = [
        {"cluster_id": name, "state": "RUNNING", "num_workers": 3} for name in "abc"
    ]
    clusters += [{"cluster_id": "d", "state": "running"}]
    activity = [
        {"cluster_id": name, "last_activity_time": AS_OF - hours * HOUR}
        for name, hours in (("a", 9), ("a", 2.5), ("b", 2), ("d", 9))
    ]
    idle = report(
        "idle_running_clusters", raw_clusters=clusters, raw_cluster_metadata=activity
    )
    assert idle == [("a", None, None, AS_OF - 2.5 * HOUR, 2.5, 10.0)]


def test_cluster_node_hours_are_clipped_to_lookback_and_split_at_midnight(report):
    def make_cluster(name, start, end=None, **fields):
        times = {
            "start_time": epoch_ms(start),
            "terminated_time": epoch_ms(end) if end else 0,
        }
        return {"cluster_id": name, **times, **fields}

    clusters = [
        make_cluster("early", START - DAY, START + 25 * HOUR, num_workers=1),
        make_cluster("live", AS_OF - 3 * HOUR, state="RUNNING", num_workers=-2),
        make_cluster("no end", NOON, state="ERROR"),
        make_cluster("backwards", NOON, NOON - HOUR),
    ]
    assert report("cluster_node_hours_daily", raw_clusters=clusters) == [
        (date(2024, 1, 4), None, 1, 24.0, 48.0),
        (date(2024, 1, 5), None, 1, 1.0, 2.0),
        (date(2024, 2, 2), None, 1, 3.0, 3.0),
    ]


def test_usage_by_user_normalizes_email_addresses(report):
    cluster = {
        "cluster_id": "a",
        "state": "RUNNING",
        "start_time": epoch_ms(AS_OF - 2 * HOUR),
    }
    queries = [
        statement(
            user_email="ANN@corp.example ", duration_ms=1_800_000, data_scanned_bytes=7
        ),
        statement(start=AS_OF, user_email="ann@corp.example", duration_ms=5),
        statement(user_email=" ", duration_ms=-5, data_scanned_bytes=-1),
    ]
    clusters = [cluster | {"creator_user_name": "ann@corp.example", "num_workers": 2}]
    assert report(
        "usage_by_user", raw_clusters=clusters, raw_query_history=queries
    ) == [
        (None, 0, 0.0, 1, 0.0, 0),
        ("ann@corp.example", 1, 6.0, 1, 0.5, 7),
    ]


def test_warehouse_query_performance_has_exact_percentiles_and_unused_warehouses(
    report,
):
    queries = [
        statement(warehouse_id="gone", duration_ms=ms) for ms in (1, 2, 30_000, 30_001)
    ]
    queries += [
        statement(start=START, error_message=""),
        statement(start=START - MICROSECOND),
    ]
    warehouses = [{"id": "w", "name": "bi", "cluster_size": "Small"}]
    feeds = {"raw_query_history": queries, "raw_warehouses": warehouses}
    assert report("warehouse_query_performance", **feeds) == [
        (None, None, None, 1, 0, 1, None, None, None),
        ("gone", None, None, 4, 1, 0, 15_001.0, 2, 30_001),
        ("w", "bi", "Small", 0, 0, 0, None, None, None),
    ]


def test_slowest_queries_return_top_ten_distinct_with_ties_broken_by_id(report):
    queries = [
        statement("long " * 9000, duration_ms=30_001 + (n == 11)) for n in range(12)
    ]
    queries += [statement(warehouse_id="w", duration_ms=30_000)]
    slowest = report("slowest_queries_per_warehouse", raw_query_history=queries)
    expected_ids = [21, *range(10, 19)]
    assert [row[:3] for row in slowest] == [
        (None, n, f"q{q}") for n, q in enumerate(expected_ids, 1)
    ]
    assert {row[-1] for row in slowest} == {"long " * 9000}


def test_query_shape_costs_ignore_literals_case_and_whitespace(report):
    queries = [
        statement("SELECT t1 WHERE a IN (1, 2.5,'it''s')", duration_ms=30_001),
        statement(
            " select\tT1 where a in (7)", duration_ms=30_000, data_scanned_bytes=4
        ),
        statement(""),
        statement(None, duration_ms=5),
    ]
    assert report("query_shape_costs", raw_query_history=queries) == [
        ("", 1, 0, None, None, "q12"),
        ("select t1 where a in (?)", 2, 1, 60_001, 4, "q10"),
    ]


def test_table_usage_flags_stale_table_with_recent_reads(report):
    stale_time = STALE - MICROSECOND
    tables = [table(name, last_access_time=stale_time) for name in "Ab"] + [
        table("c"),
        table("v", "VIEW"),
    ]
    queries = [
        statement("SELECT 1 FROM c.s.a JOIN C.S.A JOIN c.s.v", STALE),
        statement("DELETE FROM c.s.b WHERE datefrom c.s.c", stale_time),
        statement("SELECT 1 FROM c.s.b", AS_OF, error_message=""),
    ]
    assert report(
        "table_usage_from_queries", raw_tables=tables, raw_query_history=queries
    ) == [
        ("c", "s", "A", 1, STALE, "stale", True),
        ("c", "s", "b", 1, stale_time, "stale", False),
        ("c", "s", "c", 0, None, "active", False),
    ]


def test_catalog_health_scorecard_includes_catalogs_from_either_feed(report):
    tables = [
        table("a", last_access_time=STALE),
        table("b", last_access_time=STALE - MICROSECOND),
    ]
    queries = [
        statement(user_email="ann@corp.example", duration_ms=30_001),
        statement(user_email="ANN@corp.example ", duration_ms=30_000, error_message=""),
        statement(catalog_name="C", user_email=""),
    ]
    assert report(
        "catalog_health_scorecard", raw_tables=tables, raw_query_history=queries
    ) == [
        (None, 0, 0, 2, 1, 1, 0.5),
        ("C", 0, 0, 1, 0, 0, 0.0),
        ("c", 2, 1, 0, 0, 0, None),
    ]


def test_lineage_downstream_impact_counts_distinct_tables_excluding_self(report):
    queries = make_lineage_statements("ab ac bc cd dc ee") + make_lineage_statements(
        "da", error_message=""
    )
    assert report("lineage_downstream_impact", raw_query_history=queries) == [
        ("c.s.a", 2, 3, 2),
        ("c.s.b", 1, 2, 2),
        ("c.s.c", 1, 1, 1),
        ("c.s.d", 1, 1, 1),
    ]


def test_lineage_outdated_inputs_picks_nearest_with_ties_broken_by_name(report):
    tables = [table(name, last_altered_at=STALE - MICROSECOND) for name in "aBz"]
    tables += [
        table("f", last_altered_at=STALE),
        table("v", "VIEW", last_altered_at=START),
    ]
    queries = make_lineage_statements("ab ac bc cd ce ze fg vg")
    assert report(
        "lineage_outdated_inputs", raw_tables=tables, raw_query_history=queries
    ) == [
        ("c.s.c", "c.s.a", 1),
        ("c.s.d", "c.s.a", 2),
        ("c.s.e", "c.s.z", 1),
    ]


def test_lineage_table_groups_ignore_edge_direction(report):
    assert report(
        "lineage_table_groups", raw_query_history=make_lineage_statements("bc ac yx zz")
    ) == [
        *((f"c.s.{name}", "c.s.a", 3) for name in "abc"),
        *((f"c.s.{name}", "c.s.x", 2) for name in "xy"),
    ]


def test_lineage_cycles_exclude_table_between_two_cycles(report):
    cycles = report(
        "lineage_cycles",
        raw_query_history=make_lineage_statements("ab bc ca ba cm mx xy yx zz"),
    )
    assert cycles == [
        (f"c.s.{name}", length) for name, length in zip("abcxy", (2, 2, 3, 2, 2))
    ]


def test_lineage_rebuild_plan_waits_for_the_slowest_input_not_the_deepest(report):
    queries = (
        make_lineage_statements("ab bc cb", duration_ms=10)
        + make_lineage_statements("bc", duration_ms=20)
        + make_lineage_statements("cd de")
    )
    queries += make_lineage_statements("as", duration_ms=500) + make_lineage_statements(
        "se", duration_ms=-1
    )
    queries += make_lineage_statements(
        "ea", duration_ms=900, error_message=""
    ) + make_lineage_statements("zz", duration_ms=3)
    plan = report("lineage_rebuild_plan", raw_query_history=queries)
    assert [
        (name[-1] + unit[-1], level, ready_ms) for name, unit, level, ready_ms in plan
    ] == [
        ("aa", 0, 0),
        ("bb", 1, 30),
        ("cb", 1, 30),
        ("dd", 2, 30),
        ("ee", 3, 500),
        ("ss", 1, 500),
        ("zz", 0, 3),
    ]


def test_failed_load_exposure_spans_failed_load_end_to_next_load_end(report):
    def make_read_query(name, hours, user, **fields):
        text = f"SELECT 1 FROM c.s.{name} JOIN c.s.{name}"
        return statement(text, NOON + hours * HOUR, user_email=user, **fields)

    queries = make_lineage_statements(
        "xa xb xc", end_time=NOON, error_message=""
    ) + make_lineage_statements("xc", end_time=NOON)
    queries += make_lineage_statements(
        "aa", start=NOON, end_time=NOON + 2 * HOUR
    ) + make_lineage_statements("xd", error_message="")
    queries += [
        make_read_query("a", -1, "early"),
        make_read_query("a", 0, "Ann "),
        make_read_query("a", 1, "ann"),
    ]
    queries += [
        make_read_query("a", 2, "bo"),
        make_read_query("a", 1, "cy", error_message=""),
    ]
    queries += [make_read_query("b", 9, ""), make_read_query("c", 1, "ann")]
    assert report("failed_load_exposure", raw_query_history=queries) == [
        ("c.s.a", 1, False, 2, 1),
        ("c.s.b", 1, True, 1, 0),
        ("c.s.c", 1, False, 0, 0),
    ]


def test_platform_health_hourly_covers_every_hour_and_deduplicates_all_but_logs(report):
    last_instant = AS_OF - MICROSECOND
    hourly_rows = report(
        "platform_health_hourly",
        raw_job_history=[
            run("FAILED", time) for time in (START, START - MICROSECOND, AS_OF)
        ],
        raw_query_history=[
            statement(start=last_instant, duration_ms=30_001, error_message="")
        ],
        raw_diagnostics=[
            log_event(category, "Failed", START + 59 * MINUTE)
            for category in ("Clusters", "Storage", "Workspace")
        ],
    )
    assert [row[0] for row in hourly_rows] == [
        START + hour * HOUR for hour in range(720)
    ]
    assert [row for row in hourly_rows if any(row[1:])] == [
        (START, 1, 1, 0, 0, 0, 2, 2, 0),
        (AS_OF - HOUR, 0, 0, 1, 1, 1, 0, 0, 0),
    ]


def test_feed_quality_report_counts_every_failing_row(report):
    event = log_event("Audit", None, NOON)
    feeds = {
        "raw_job_runs": [
            {"run_id": 1, "job_id": 9, "start_time": MAX_EPOCH_MS, "end_time": 5},
            {"run_id": 1, "start_time": MAX_EPOCH_MS + 1, "end_time": 0},
        ],
        "raw_jobs": [{"job_id": 1}],
        "raw_query_history": [
            statement(warehouse_id="W"),
            statement(start=None, warehouse_id="w"),
        ],
        "raw_warehouses": [{"id": "w"}],
        "raw_diagnostics": [
            event | {"time_received": NOON + HOUR, "properties_s": "[]"},
            event | {"time_received": NOON + HOUR + MICROSECOND, "properties_s": None},
            event | {"time_generated": None},
        ],
    }
    assert report("feed_quality_report", **feeds) == [
        ("raw_diagnostics", "bad_payload", 4, 6),
        ("raw_diagnostics", "late", 2, 6),
        ("raw_diagnostics", "no_time", 2, 6),
        ("raw_job_runs", "bad_start", 2, 4),
        ("raw_job_runs", "ends_before_start", 2, 4),
        ("raw_job_runs", "repeated_key", 3, 4),
        ("raw_job_runs", "unknown_job", 2, 4),
        ("raw_jobs", "no_settings", 2, 2),
        ("raw_jobs", "repeated_key", 1, 2),
        ("raw_query_history", "bad_start", 2, 4),
        ("raw_query_history", "repeated_key", 2, 4),
        ("raw_query_history", "unknown_warehouse", 2, 4),
    ]


def test_storage_latency_changes_split_periods_one_week_before_as_of(report):
    calls = [(STALE - MICROSECOND, ms) for ms in (*range(1, 20), 900, -1, "slow")]
    calls += [(STALE, 38), (AS_OF, 5000), (START - MICROSECOND, 5000)]
    events = [
        log_event(
            "Storage",
            None,
            time,
            storage_account_name="st",
            operation="read",
            latency_ms=ms,
        )
        for time, ms in calls
    ]
    changes = report("storage_latency_changes", raw_diagnostics=events)
    assert changes == [("st", "read", 40, 2, 19, 38, 2.0)]
