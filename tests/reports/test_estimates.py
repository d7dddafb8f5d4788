"""Check that approximate reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from telemetry_marts.reports.estimates import (
    approx_active_users,
    approx_noisy_log_sources,
    approx_query_latency_percentiles,
)
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.feeds import AS_OF, FIXED_SETTINGS, make_feed_df, log_event

LOOKBACK_START = f"TIMESTAMPTZ '{FIXED_SETTINGS.lookback_start}'"


@pytest.fixture(params=["odd", "sf0.1"])
def source(request, odd_feeds, data_dir):
    return odd_feeds if request.param == "odd" else str(data_dir / request.param)


def index_by_first_two_columns(rows):
    return {row[:2]: row[2:] for row in rows}


def test_latency_percentiles(spark, source):
    exact = connect_duckdb(source).sql(f"""
        SELECT warehouse_id, statement_type, list(duration_ms ORDER BY duration_ms)
        FROM raw_query_history
        WHERE start_time >= {LOOKBACK_START} AND duration_ms IS NOT NULL
        GROUP BY ALL
    """)
    groups = index_by_first_two_columns(exact.fetchall())
    estimates = index_by_first_two_columns(
        collect_sorted_rows(approx_query_latency_percentiles(spark, source))
    )
    assert estimates.keys() == groups.keys()
    for key, (count, *percentiles) in estimates.items():
        (durations,) = groups[key]
        assert count == len(durations) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_active_users(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT DISTINCT catalog_name, day, count(*) OVER today,
               count(DISTINCT name) OVER today, count(DISTINCT name) OVER week
        FROM (SELECT catalog_name, start_time::DATE AS day, lower(trim(user_email, ' ')) AS name
              FROM raw_query_history)
        WHERE day IS NOT NULL AND name <> ''
        WINDOW today AS (PARTITION BY catalog_name, day),
               week AS (PARTITION BY catalog_name ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
    """)
    daily_counts = index_by_first_two_columns(exact.fetchall())
    estimates = index_by_first_two_columns(
        collect_sorted_rows(approx_active_users(spark, source))
    )
    assert estimates.keys() == daily_counts.keys()
    for key, (row_count, *user_counts) in estimates.items():
        assert row_count == daily_counts[key][0]
        assert user_counts == pytest.approx(daily_counts[key][1:], rel=0.05, abs=1)


def assert_heavy_hitters(reported, counts):
    total = counts.total()
    assert {
        name for name, count in counts.items() if count >= 0.005 * total
    } <= reported.keys()
    for name, (estimate, category_events) in reported.items():
        assert category_events == total and counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_noisy_log_sources(spark, source):
    reported = collect_sorted_rows(approx_noisy_log_sources(spark, source))
    for category, json_key in {
        "Clusters": "ClusterId",
        "Storage": "storage_account_name",
    }.items():
        exact = connect_duckdb(source).sql(f"""
            SELECT coalesce(try_cast(properties_s AS JSON) ->> '$.{json_key}', ''), count(*)
            FROM raw_diagnostics
            WHERE category = '{category}' AND time_generated >= {LOOKBACK_START}
            GROUP BY ALL
        """)
        sources = {row[1]: row[2:] for row in reported if row[0] == category}
        assert_heavy_hitters(sources, Counter(dict(exact.fetchall())))


def test_noisy_log_sources_when_cardinality_exceeds_sketch_capacity(spark):
    num_events = 200_000
    id_expr = (
        "CASE WHEN n % 3 = 0 THEN 'hot' WHEN n % 125 = 1 THEN 'warm' ELSE string(n) END"
    )
    log_df = (
        make_feed_df(
            spark, "raw_diagnostics", [log_event("Clusters", "Started", AS_OF)]
        )
        .withColumn("n", F.expr(f"explode(sequence(0, {num_events - 1}))"))
        .repartition(4)
        .withColumn(
            "properties_s", F.expr(f"to_json(named_struct('ClusterId', {id_expr}))")
        )
    )
    counts = Counter(
        "hot" if n % 3 == 0 else "warm" if n % 125 == 1 else n
        for n in range(num_events)
    )
    reported = collect_sorted_rows(
        approx_noisy_log_sources(spark, {"raw_diagnostics": log_df})
    )
    assert_heavy_hitters({row[1]: row[2:] for row in reported}, counts)
