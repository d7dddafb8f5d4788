"""Tests for the physical plan properties that determine whether a job scales."""

import random
import re

import pytest

from telemetry_marts import Refresh, read_feed
from telemetry_marts.functions.times import DAY, utc_day
from telemetry_marts.plans.tables import derive_table
from telemetry_marts.registry import discover_batch_jobs
from telemetry_marts.session import run_concurrently
from telemetry_marts.sources.schemas import EVENT_TIME_COLUMNS
from tests.effort import measured
from tests.feeds import AS_OF, FIXED_SETTINGS, make_feed_df, write_feeds
from tests.sessions import session_conf

REPORTS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if ".reports." in job.__module__
}


@pytest.fixture(scope="module")
def reports(spark, odd_feeds):
    results = run_concurrently(
        spark, lambda report: report(spark, odd_feeds), REPORTS.values()
    )
    return dict(zip(REPORTS, results))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(reports, plan_of, name):
    plan = plan_of(reports[name])
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_log_rollup_pushes_down_filters_and_shuffles_once(spark, sample_feeds, plan_of):
    plan = plan_of(
        derive_table(spark, sample_feeds, "monitor_clusters", FIXED_SETTINGS)
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "EqualTo(category,Clusters)" in pushed_filters
        and "GreaterThanOrEqual(time_generated" in pushed_filters
    )
    assert count_plan_nodes(plan, "Exchange") == 1 and plan.count("json_tuple(") == 1


def test_workspace_rollup_prunes_payload_column(spark, sample_feeds, plan_of):
    assert "properties_s" not in plan_of(
        derive_table(spark, sample_feeds, "monitor_workspace", FIXED_SETTINGS)
    )


def test_query_metrics_read_two_columns(spark, sample_feeds, plan_of):
    plan = plan_of(
        derive_table(spark, sample_feeds, "query_performance_metrics", FIXED_SETTINGS)
    )
    assert "ReadSchema: struct<duration_ms:bigint,start_time:timestamp>" in plan


def test_runs_are_not_shuffled_when_definitions_are_broadcast(
    spark, sample_feeds, plan_of
):
    assert (
        count_plan_nodes(
            plan_of(
                derive_table(spark, sample_feeds, "pipeline_health", FIXED_SETTINGS)
            ),
            "Exchange",
        )
        == 0
    )


def test_large_definitions_use_salted_join(spark, sample_feeds, large_cluster, plan_of):
    plan = plan_of(derive_table(spark, sample_feeds, "pipeline_health", FIXED_SETTINGS))
    assert re.search(r"hashpartitioning\(job_id#\w+, _slice#", plan)


def test_slowest_queries_apply_rank_limit_before_shuffle(spark, sample_feeds, plan_of):
    plan = plan_of(REPORTS["slowest_queries_per_warehouse"](spark, sample_feeds))
    assert (
        re.search(r"dense_rank\(.*\), 10, Partial", plan)
        and count_plan_nodes(plan, "Exchange") == 1
    )


@pytest.mark.parametrize(
    "name",
    ["query_shape_costs", "query_shape_regressions", "slowest_queries_per_warehouse"],
)
def test_statements_are_shuffled_without_query_text(spark, tmp_path, name):
    text = "".join(random.Random(0).choices("abcdefgh ", k=100_000))
    statements = [
        {"query_id": str(n), "query_text": f"{text} {n}", "duration_ms": 40_000 + n}
        | {"start_time": AS_OF - DAY}
        for n in range(200)
    ]
    source = write_feeds(tmp_path / "feeds", {"raw_query_history": statements})
    with measured(spark, tmp_path / "events") as metrics:
        REPORTS[name](spark, source).collect()
    assert metrics["shuffled_bytes"] < 11 * len(text)


def test_refresh_scans_log_once(spark, sample_feeds, marts, tmp_path):
    log_row_count = read_feed(spark, sample_feeds, "raw_diagnostics").count()
    with measured(spark, tmp_path / "events") as metrics:
        Refresh(marts, FIXED_SETTINGS).bronze(sample_feeds, ["log"])
    assert log_row_count <= metrics["read"] < 1.1 * log_row_count


@pytest.mark.parametrize(
    "name", ["filter_lookback", "feed_volume_anomalies", "query_metrics_backfill"]
)
def test_out_of_range_date_partitions_are_pruned(spark, tmp_path, name):
    for feed, time_col in EVENT_TIME_COLUMNS.items():
        df = make_feed_df(
            spark,
            feed,
            [{time_col: AS_OF - DAY}, *[{time_col: AS_OF - 99 * DAY}] * 5000],
        )
        # Use JSON because Parquet statistics could skip the old rows even without partition pruning.
        dated_df = df.withColumn("event_date", utc_day(time_col))
        dated_df.write.partitionBy("event_date").json(str(tmp_path / f"{feed}.json"))
    pushdown_disabled = session_conf(
        spark, {"spark.sql.json.filterPushdown.enabled": "false"}
    )
    with pushdown_disabled, measured(spark, tmp_path / "events") as metrics:
        assert discover_batch_jobs()[name](spark, str(tmp_path)).collect()
    assert metrics["read"] < 100


def test_job_view_aggregates_once_with_skewed_jobs(
    spark, sample_feeds, large_cluster, capsys
):
    view_df = discover_batch_jobs()["job_health_view"](spark, sample_feeds)
    view_df.collect()
    view_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2 and "ReusedExchange" in final_plan
