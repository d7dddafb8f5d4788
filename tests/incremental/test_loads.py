"""Tests that incremental loads are idempotent and independent of delivery order."""

from dataclasses import replace
from datetime import date
from itertools import product

import pytest

from telemetry_marts import read_feed
from telemetry_marts.functions.times import DAY, HOUR, MICROSECOND
from telemetry_marts.incremental.current_runs import CurrentRuns, job_runs_upsert
from telemetry_marts.incremental.deliveries import delivery_index, split_evenly
from telemetry_marts.incremental.listing_load import ListingTables, listing_export_load
from telemetry_marts.incremental.poll_history import (
    JobDefinitionHistory,
    job_definition_history,
)
from telemetry_marts.incremental.query_history import (
    QueryMetricsHistory,
    RollingQueryHistory,
)
from telemetry_marts.incremental.storage_rollup import (
    DailyStorageRollup,
    monitor_storage_incremental,
)
from telemetry_marts.session import run_concurrently
from telemetry_marts.sinks.saved_table import Batch
from telemetry_marts.sources.listings import JOB_RUNS
from telemetry_marts.streaming.clusters import stream_cluster_state_changes
from telemetry_marts.streaming.jobs import stream_job_metrics
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.feeds import (
    AS_OF,
    FIXED_SETTINGS,
    epoch_ms,
    make_feed_df,
    make_listing_line,
    write_feeds,
)

# Deliveries arrive out of order, and one is replayed.
DELIVERY_ORDER = (2, 0, 1, 0)


@pytest.fixture
def deliveries(spark, odd_feeds):
    def make_deliveries(feed):
        parts = split_evenly(read_feed(spark, odd_feeds, feed), feed, 3)
        return [(parts[index], Batch(f"delivery {index}")) for index in DELIVERY_ORDER]

    return make_deliveries


def statements(spark, **start_times):
    rows = [
        {"query_id": query_id, "start_time": start}
        for query_id, start in start_times.items()
    ]
    return make_feed_df(spark, "raw_query_history", rows)


def test_every_row_is_in_exactly_one_delivery(spark, odd_feeds):
    df = read_feed(spark, odd_feeds, "raw_query_history")
    sizes = [part.count() for part in split_evenly(df, "raw_query_history", 3)]
    counts_by_delivery = df.groupBy(delivery_index(df, "raw_query_history", 3)).count()
    assert collect_sorted_rows(counts_by_delivery) == list(enumerate(sizes))
    assert sum(sizes) == df.count()


def test_current_runs(spark, odd_feeds, deliveries, tmp_path):
    for lines, _ in deliveries("raw_listing_lines"):
        CurrentRuns(spark, str(tmp_path)).merge_polls(lines)
    table = CurrentRuns(spark, str(tmp_path))
    table.merge_snapshot(read_feed(spark, odd_feeds, "raw_job_runs"))

    assert_matches_sql(table.read(), job_runs_upsert, odd_feeds)
    rejects = JOB_RUNS.rejects(read_feed(spark, odd_feeds, "raw_listing_lines"))
    assert_same_rows(table.quarantine.read().select(rejects.columns), rejects)


def test_corrected_start_time_updates_run_without_duplicating_it(spark, tmp_path):
    table = CurrentRuns(spark, str(tmp_path))
    table.merge_snapshot(
        make_feed_df(spark, "raw_job_runs", [{"run_id": 1, "start_time": 0}])
    )
    line = make_listing_line(1, "job_runs", AS_OF, run_id=1, start_time=epoch_ms(AS_OF))
    table.merge_polls(make_feed_df(spark, "raw_listing_lines", [line]))
    assert collect_sorted_rows(
        spark.sql(table.result_sql()).select("run_id", "start_time")
    ) == [(1, AS_OF)]


def test_job_definition_history(spark, odd_feeds, deliveries, tmp_path):
    for lines, _ in deliveries("raw_listing_lines"):
        history = JobDefinitionHistory(spark, str(tmp_path))
        history.merge_polls(lines)
    assert_matches_sql(history.read(), job_definition_history, odd_feeds)


def test_late_arriving_poll_splits_existing_version(spark, tmp_path):
    history = JobDefinitionHistory(spark, str(tmp_path))
    for polls in ({0: "a", 1: "b", 2: "b"}, {5: "b", 6: "c"}, {3: "late"}):
        lines = [
            make_listing_line(
                day, "jobs", AS_OF + day * DAY, job_id=1, settings={"name": name}
            )
            for day, name in polls.items()
        ]
        history.merge_polls(make_feed_df(spark, "raw_listing_lines", lines))

    versions = collect_sorted_rows(
        history.read().select("version_no", "name", "valid_from", "valid_to")
    )
    starts = [AS_OF + day * DAY for day in (0, 1, 3, 5, 6)]
    names = ["a", "b", "late", "b", "c"]
    assert versions == list(zip(range(1, 6), names, starts, [*starts[1:], None]))


def test_listing_tables(spark, odd_feeds, deliveries, tmp_path):
    for lines, batch in deliveries("raw_listing_lines"):
        tables = ListingTables(spark, str(tmp_path))
        tables.load(lines, batch)
    assert_matches_sql(tables.outcomes(), listing_export_load, odd_feeds)


def test_truncated_page_is_quarantined_and_excluded_from_results(spark, tmp_path):
    # Synthetic page fragments: entries followed by the closing bracket of their JSON array.
    entry = '{"run_id":1,"job_id":1,"cluster_id":"c","state":"%s"}'
    bodies = [
        entry % "RUNNING" + '],"next":[',
        entry % "ERROR" + '],"items":[' + entry % "ERROR",
    ]
    lines = [
        {"line_id": n, "listing": listing, "polled_at": AS_OF + n * HOUR, "body": body}
        for n, (listing, body) in enumerate(
            product(("clusters", "jobs", "job_runs"), bodies)
        )
    ]
    source = write_feeds(tmp_path, {"raw_listing_lines": lines})
    assert (
        collect_sorted_rows(listing_export_load(spark, source).select("outcome"))
        == [("malformed",)] * 6
    )
    jobs = (
        job_runs_upsert,
        job_definition_history,
        stream_job_metrics,
        stream_cluster_state_changes,
    )
    assert (
        run_concurrently(spark, lambda job: job(spark, source).count(), jobs) == [0] * 4
    )


def test_daily_storage_rollup(spark, odd_feeds, deliveries, tmp_path):
    for events, batch in deliveries("raw_diagnostics"):
        rollup = DailyStorageRollup(spark, str(tmp_path))
        rollup.apply(events, batch)
    assert_matches_sql(rollup.read(), monitor_storage_incremental, odd_feeds)


def test_midday_load_expires_partial_day_without_rewriting_other_partitions(
    spark, tmp_path
):
    history = RollingQueryHistory(spark, str(tmp_path))
    later = replace(FIXED_SETTINGS, as_of=AS_OF + 36 * HOUR)
    cutoff = later.lookback_start
    initial = {
        "old": cutoff - DAY,
        "just_old": cutoff - MICROSECOND,
        "edge": cutoff,
        "kept": AS_OF,
    }
    assert history.load(statements(spark, **initial), FIXED_SETTINGS) == 4
    files = history.statements.read({AS_OF.date()}).inputFiles()

    assert (
        history.load(
            statements(spark, kept=AS_OF, new=AS_OF + DAY, untimed=None), later
        )
        == 1
    )
    assert collect_sorted_rows(history.read().select("query_id", "ingestion_ts")) == [
        ("edge", AS_OF),
        ("kept", AS_OF),
        ("new", later.as_of),
    ]
    assert history.statements.read({AS_OF.date()}).inputFiles() == files


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    history = QueryMetricsHistory(spark, str(tmp_path))
    days = [date(2024, 2, day) for day in (3, 4, 5)]
    initial = statements(spark, a=AS_OF)
    updated = statements(spark, a=AS_OF, b=AS_OF)
    history.backfill({"raw_query_history": initial}, days[0], days[2], FIXED_SETTINGS)
    history.backfill({"raw_query_history": updated}, days[1], days[1], FIXED_SETTINGS)
    counts = collect_sorted_rows(history.read().select("snapshot_date", "query_count"))
    assert counts == list(zip(days, [0, 2, 1]))
