"""End-to-end CLI tests, from argument parsing to saved tables."""

import os
import shutil
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

import telemetry_marts
from telemetry_marts.cli import main
from telemetry_marts.commands import LOAD_TARGETS
from telemetry_marts.incremental.query_history import (
    QueryMetricsHistory,
    query_metrics_backfill,
)
from telemetry_marts.registry import STREAM_JOBS, discover_batch_jobs
from tests.comparing import assert_matches_sql

AS_OF_ARGS = ("--as-of", "2024-02-03")
DOCS_DIR = Path(__file__).parents[1] / "docs"


def command(*args):
    return main([str(arg) for arg in args])


def run_cli_in_subprocess(cwd, *args):
    subprocess.run(
        [sys.executable, "-m", "telemetry_marts", *args],
        cwd=cwd,
        env={
            **os.environ,
            "PYTHONPATH": str(Path(telemetry_marts.__file__).parents[1]),
        },
        check=True,
        timeout=300,
    )


@pytest.fixture
def marts_options(spark, tmp_path):
    return "--root", str(tmp_path / "marts"), "--namespace", f"cli_{uuid.uuid4().hex}"


def test_dashboard_reads_saved_layers_in_new_process(
    spark, odd_feeds, marts_options, tmp_path
):
    assert (
        command("refresh", "bronze", "--source", odd_feeds, *marts_options, *AS_OF_ARGS)
        == 0
    )
    for layer in ("silver", "gold"):
        assert command("refresh", layer, *marts_options, *AS_OF_ARGS) == 0

    output = str(tmp_path / "overview")
    run_cli_in_subprocess(
        tmp_path, "dashboard", "overview", "--output", output, *marts_options
    )
    assert_matches_sql(
        spark.read.parquet(output),
        discover_batch_jobs()["refresh_all_layers"],
        odd_feeds,
    )


def test_maintenance_commands_after_full_refresh(odd_feeds, marts_options, capsys):
    source_args = ("--source", odd_feeds)
    assert command("refresh", "all", *source_args, *marts_options, *AS_OF_ARGS) == 0
    assert len(capsys.readouterr().out.splitlines()) == 22
    assert (
        command(
            "refresh",
            "bronze",
            "--group",
            "log",
            *source_args,
            *marts_options,
            *AS_OF_ARGS,
        )
        == 0
    )
    assert len(capsys.readouterr().out.splitlines()) == 3

    # The full refresh already completed, so resuming it must not overwrite the later refresh.
    assert command("resume", *source_args, *marts_options) == 0
    assert capsys.readouterr().out == ""

    assert command("status", *marts_options) == 0
    assert "query_performance_metrics" in capsys.readouterr().out
    assert command("unused-folders", *marts_options[:2]) == 0
    tables = [Path(path).parent.name for path in capsys.readouterr().out.splitlines()]
    assert tables == ["monitor_clusters", "monitor_storage", "monitor_workspace"]


def test_feed_check_fails_above_threshold_but_saves_report(
    spark, odd_feeds, sample_feeds, marts_options, capsys
):
    assert command("check", "--source", odd_feeds, *marts_options) == 1
    assert "raw_job_runs.repeated_key" in capsys.readouterr().err
    assert spark.table(f"{marts_options[-1]}_bronze.feed_quality").count() == 12
    assert command("check", "--source", sample_feeds, *marts_options) == 0


def test_report_reads_feed_from_catalog_table(spark, odd_feeds, tmp_path):
    spark.read.parquet(f"{odd_feeds}/raw_tables.parquet").createOrReplaceTempView(
        "inventory"
    )
    name = "stale_storage_rollup"
    output = str(tmp_path / "report")
    assert (
        command(
            "run",
            name,
            "--table",
            "raw_tables=inventory",
            "--output",
            output,
            *AS_OF_ARGS,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output), discover_batch_jobs()[name], odd_feeds
    )


@pytest.mark.parametrize("target", LOAD_TARGETS)
def test_load_writes_parquet_files(spark, odd_feeds, tmp_path, target):
    options = (
        "--source",
        odd_feeds,
        "--root",
        tmp_path,
        "--batch",
        "first",
        *AS_OF_ARGS,
    )
    assert command("load", target, *options) == 0
    assert list(tmp_path.rglob("*.parquet"))


def test_backfill_can_be_exported_and_expired(spark, odd_feeds, tmp_path):
    date_args = ("--first", "2024-01-21", "--last", "2024-02-03")
    assert (
        command("backfill", "--source", odd_feeds, "--root", tmp_path, *date_args) == 0
    )
    output = str(tmp_path / "exported")
    assert command("export", "snapshots", "--root", tmp_path, "--output", output) == 0
    assert_matches_sql(spark.read.parquet(output), query_metrics_backfill, odd_feeds)

    assert (
        command("expire", "snapshots", "--root", tmp_path, "--before", "2024-02-01")
        == 0
    )
    assert QueryMetricsHistory(spark, str(tmp_path)).read().count() == 3


def test_stream_processes_available_inbox_files(spark, odd_feeds, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "result")
    inbox.mkdir()
    shutil.copy(f"{odd_feeds}/raw_query_history.parquet", inbox)
    path_args = ("--inbox", inbox, "--root", tmp_path / "job", "--source", odd_feeds)
    assert command("stream", "query-performance", *path_args, "--output", output) == 0
    job = discover_batch_jobs()["stream_query_performance"]
    assert_matches_sql(spark.read.parquet(output), job, odd_feeds)


def test_published_result_is_available_by_name_in_new_process(
    spark, odd_feeds, marts_options, tmp_path
):
    source_args = ("--source", odd_feeds, "--batch", "all")
    assert command("load", "storage-rollup", *source_args, *marts_options) == 0
    name = "monitor_storage_incremental"
    output = str(tmp_path / "result")
    assert (
        command("export", "--root", f"{marts_options[1]}/{name}", "--output", output)
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output), discover_batch_jobs()[name], odd_feeds
    )

    run_cli_in_subprocess(
        tmp_path, "live", *marts_options, "--output", f"{output}-described"
    )
    summary_row = spark.read.parquet(f"{output}-described").first()
    assert summary_row[:2] == (name, spark.read.parquet(output).count())


def test_alert_check_persists_notifications(spark, odd_feeds, tmp_path):
    date_args = ("--first", "2024-01-04", "--last", "2024-02-02")
    output = str(tmp_path / "sent")
    assert command("alerts", "--source", odd_feeds, "--root", tmp_path, *date_args) == 0
    assert (
        command("export", "notifications", "--root", tmp_path, "--output", output) == 0
    )
    assert spark.read.parquet(output).filter("event = 'opened'").count() > 0


def test_every_job_is_listed_with_description(capsys):
    assert command("list") == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_batch_jobs().keys()


@pytest.mark.skipif(not DOCS_DIR.exists(), reason="a source distribution has no docs")
def test_every_job_is_documented():
    text = "".join(page.read_text(encoding="utf-8") for page in DOCS_DIR.glob("*.md"))
    names = [*discover_batch_jobs(), *STREAM_JOBS, *LOAD_TARGETS]
    assert [name for name in names if f"`{name}`" not in text] == []


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["refresh", "gold"], "refresh the silver layer first"),
        (["refresh", "bronze"], "--source or --table"),
        (["refresh", "all", "--group", "api"], "bronze layer only"),
        (["refresh", "silver", "--lookback-days", "0"], "at least 1"),
    ],
)
def test_usage_errors_print_message_without_traceback(
    marts_options, capsys, arguments, message
):
    assert command(*arguments, *marts_options) == 1
    assert message in capsys.readouterr().err
