"""Tests that every job matches its reference SQL on sample, edge-case and empty feeds.

The edge-case feeds (``odd_feeds``) run with large-cluster settings, so they also cover salted
joins and a non-UTC session time zone. A job without reference SQL only has to run successfully
here; its own tests check its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from typing import NamedTuple

import duckdb
import pytest

from telemetry_marts.expected import load_expected_sql
from telemetry_marts.registry import discover_batch_jobs
from tests.comparing import assert_same_rows, connect_duckdb
from tests.sessions import as_on_a_large_cluster

JOBS = discover_batch_jobs()


class Runs(NamedTuple):
    results: dict[str, Future]
    database: duckdb.DuckDBPyConnection


@pytest.fixture(scope="module", params=["sample_feeds", "odd_feeds", "empty_feeds"])
def runs(request, spark) -> Iterator[Runs]:
    """Run the selected jobs concurrently, since each uses only a few cores on small feeds."""
    source = request.getfixturevalue(request.param)
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_job(name: str):
        return JOBS[name](spark, source).toArrow()

    conf_context = (
        as_on_a_large_cluster(spark) if request.param == "odd_feeds" else nullcontext()
    )
    with conf_context, ThreadPoolExecutor(6) as pool:
        yield Runs(
            {name: pool.submit(run_job, name) for name in names}, connect_duckdb(source)
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_expected_sql(runs, name):
    result = runs.results[name].result()
    if sql := load_expected_sql(JOBS[name]):
        assert_same_rows(result, runs.database.sql(sql).to_arrow_table())
