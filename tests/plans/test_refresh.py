"""Test that refreshes are idempotent and resumable, and that invalid input causes no writes."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from telemetry_marts import (
    FeedError,
    Marts,
    MartsError,
    MissingTableError,
    Refresh,
    read_feed,
    resume_full_refresh,
    run_full_refresh,
)
from telemetry_marts.layers import dashboards
from telemetry_marts.plans.single_tables import data_product_health_view
from telemetry_marts.plans.summaries import extract_outcomes
from telemetry_marts.plans.tables import BRONZE, GOLD, SILVER, TABLES, derive_table
from telemetry_marts.session import run_concurrently
from telemetry_marts.sources.feeds import select_feeds
from telemetry_marts.sources.schemas import FEED_SCHEMAS
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.feeds import FIXED_SETTINGS, make_source


def get_saved_states(marts):
    states = {name: marts.state(table.layer, name) for name, table in TABLES.items()}
    return {name: state for name, state in states.items() if state}


def assert_matches_full_refresh(marts, source, settings):
    def assert_table_matches(table):
        expected_df = derive_table(marts.spark, source, table.name, settings)
        assert_same_rows(marts.read(table.layer, table.name), expected_df)

    run_concurrently(marts.spark, assert_table_matches, TABLES.values())


def override_feed(spark, source, feed, transform):
    transformed_df = transform(read_feed(spark, source, feed))
    return {**select_feeds(spark, source, FEED_SCHEMAS), feed: transformed_df}


def test_full_refresh_is_idempotent(marts, odd_feeds):
    for _ in range(2):
        results = run_full_refresh(marts, odd_feeds, FIXED_SETTINGS)
    assert [result.table_name for result in results] == list(TABLES)
    assert_matches_full_refresh(marts, odd_feeds, FIXED_SETTINGS)

    failures = [row.failed_runs for row in dashboards.jobs_tab(marts).collect()]
    assert failures == sorted(failures, reverse=True) and len(set(failures)) > 2


def test_failed_refresh_resumes_with_original_as_of_time(spark, marts, odd_feeds):
    def inject_failure(runs_df):
        return runs_df.withColumn(
            "run_name", F.expr("if(run_id < 60, run_name, raise_error('lost'))")
        )

    yesterday_settings = FIXED_SETTINGS.days_earlier(1)
    with pytest.raises(Exception, match="lost"):
        run_full_refresh(
            marts,
            override_feed(spark, odd_feeds, "raw_job_runs", inject_failure),
            yesterday_settings,
        )
    saved_states = get_saved_states(marts)
    assert set(saved_states) == {table.name for table in BRONZE} - {"job_runs"}

    reopened_marts = Marts(spark, str(marts.root), marts.namespace)
    written_tables = [
        result.table_name for result in resume_full_refresh(reopened_marts, odd_feeds)
    ]
    assert written_tables == ["job_runs", *(table.name for table in SILVER + GOLD)]
    assert all(
        get_saved_states(reopened_marts)[name] == state
        for name, state in saved_states.items()
    )
    assert_matches_full_refresh(reopened_marts, odd_feeds, yesterday_settings)
    assert resume_full_refresh(reopened_marts, odd_feeds) == []


def test_resume_fails_without_previous_refresh(marts, odd_feeds):
    with pytest.raises(MartsError, match="No full refresh"):
        resume_full_refresh(marts, odd_feeds)


def test_missing_column_fails_bronze_before_any_write(spark, marts, odd_feeds):
    source = override_feed(
        spark, odd_feeds, "raw_tables", lambda df: df.drop("row_count")
    )
    with pytest.raises(FeedError, match=r"raw_tables\.row_count is missing"):
        Refresh(marts, FIXED_SETTINGS).bronze(source)
    assert get_saved_states(marts) == {}


def test_missing_table_fails_downstream_layer_before_any_write(spark, marts, odd_feeds):
    api_tables = [table for table in BRONZE if table.source_group == "api"]
    api_feeds = select_feeds(
        spark, odd_feeds, [table.inputs[0] for table in api_tables]
    )
    refresh = Refresh(marts, FIXED_SETTINGS)
    refresh.bronze(api_feeds, ["api"])

    with pytest.raises(MissingTableError, match="sql_query_history"):
        refresh.silver()
    with pytest.raises(MissingTableError, match="infra_health"):
        refresh.gold()
    assert list(get_saved_states(marts)) == [table.name for table in api_tables]


def test_empty_extract_keeps_previous_snapshot(spark, marts, odd_feeds):
    yesterday_settings = FIXED_SETTINGS.days_earlier(1)
    previous_results = Refresh(marts, yesterday_settings).bronze(odd_feeds, ["system"])
    single_feed_source = make_source(spark, raw_cluster_metadata=[{"cluster_id": "c"}])
    outcomes_df = extract_outcomes(
        marts, Refresh(marts, FIXED_SETTINGS).bronze(single_feed_source, ["system"])
    )

    expected = {
        result.table_name: ("skipped", result.row_count, yesterday_settings.as_of)
        for result in previous_results
    }
    expected["cluster_metadata"] = ("written", 1, FIXED_SETTINGS.as_of)
    assert {row[0]: row[1:] for row in collect_sorted_rows(outcomes_df)} == expected


def test_log_tables_are_skipped_when_log_feed_is_missing(marts):
    results = Refresh(marts, FIXED_SETTINGS).bronze({}, ["log"])
    assert [(result.row_count, result.status) for result in results] == [
        (0, "skipped")
    ] * 3


def test_unknown_source_groups_are_rejected(marts):
    with pytest.raises(MartsError, match="Unknown source groups"):
        Refresh(marts, FIXED_SETTINGS).bronze({}, ["logs"])


@pytest.mark.parametrize(("live", "status"), [(False, "active"), (True, "stale")])
def test_live_view_evaluates_staleness_at_query_time(spark, live, status):
    tables = [{"table_type": "BASE TABLE", "last_access_time": FIXED_SETTINGS.as_of}]
    settings = replace(FIXED_SETTINGS, live_views=live)
    view_df = data_product_health_view(
        spark, make_source(spark, raw_tables=tables), settings
    )
    assert collect_sorted_rows(view_df.select("access_status")) == [(status,)]
