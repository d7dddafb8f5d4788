"""Tests for reading listing exports and log exports."""

from pathlib import Path

from telemetry_marts.functions.times import DAY, MICROSECOND
from telemetry_marts.plans.tables import derive_table
from telemetry_marts.sources.listings import (
    CLUSTERS,
    JOB_RUNS,
    classify_lines,
    get_rejected_lines,
)
from telemetry_marts.sources.log_exports import (
    read_log_export,
    union_log_shards,
    write_log_export,
)
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    AS_OF,
    FIXED_SETTINGS,
    at,
    make_feed_df,
    make_listing_line,
    log_event,
)


def test_each_listing_line_is_parsed_or_rejected(spark):
    # Synthetic data with deliberately wrong types and truncated JSON bodies.
    lines = [
        make_listing_line(
            1, "clusters", AS_OF, cluster_id="c", state=5, num_workers="many"
        ),
        make_listing_line(2, "clusters", AS_OF, cluster_id=7),
        make_listing_line(
            3, "job_runs", AS_OF, run_id=7, state="done", start_time=1.5, end_time=2
        ),
        make_listing_line(4, "job_runs", AS_OF, run_id="7"),
        make_listing_line(5, "jobs", AS_OF, Job_Id=7),
        make_listing_line(6, "Jobs", AS_OF, job_id=7),
        {**make_listing_line(7, "jobs", AS_OF), "body": '{"job_id": 7, "sett'},
    ]
    lines = make_feed_df(spark, "raw_listing_lines", lines)
    clusters_df = CLUSTERS.entries(lines).select("cluster_id", "state", "num_workers")
    runs_df = JOB_RUNS.entries(lines).select(
        "run_id", "state", "start_time", "end_time"
    )
    assert collect_sorted_rows(clusters_df) == [("c", None, None)]
    assert collect_sorted_rows(runs_df) == [(7, None, None, 2)]
    assert dict(
        collect_sorted_rows(
            get_rejected_lines(classify_lines(lines)).select("line_id", "reason")
        )
    ) == {
        2: "no_id",
        4: "no_id",
        5: "no_id",
        6: "unknown_listing",
        7: "malformed",
    }


def test_partitions_before_lookback_are_pruned(spark, tmp_path):
    cutoff = FIXED_SETTINGS.lookback_start
    times = [cutoff - MICROSECOND, cutoff, AS_OF + DAY + MICROSECOND, None]
    export_dir = str(tmp_path / "raw_diagnostics.json")
    log_df = make_feed_df(
        spark, "raw_diagnostics", [log_event("Workspace", None, time) for time in times]
    )
    write_log_export(log_df, export_dir)
    Path(export_dir, "event_date=2024-01-03", "unreadable.json").write_text(
        "made-up junk"
    )

    result_df = read_log_export(spark, export_dir, FIXED_SETTINGS)
    assert collect_sorted_rows(result_df.select("time_generated")) == [
        (times[1],),
        (times[2],),
    ]
    assert collect_sorted_rows(
        derive_table(spark, tmp_path, "monitor_workspace", FIXED_SETTINGS)
    ) == [("ws", 2, 0, times[2])]


def test_shard_timestamps_require_valid_date_and_time(spark):
    expected_by_text = {
        "2024-01-05T10:00:00.123456Z": at("2024-01-05 10:00:00.123456"),
        "2024-01-05T10:00+01:00": at("2024-01-05 09:00"),
        **dict.fromkeys(["2024", "10:00", "2024-02-30T10:00:00Z", "n/a"]),
    }
    row_values = [["overruled", text] for text in expected_by_text]
    shard = {
        "shard_id": 1,
        "column_names": ["time_generated"] * 2,
        "row_values": row_values,
    }
    events_df = union_log_shards(
        spark, {"raw_log_shards": make_feed_df(spark, "raw_log_shards", [shard])}
    )
    assert collect_sorted_rows(events_df.select("row_no", "time_generated")) == list(
        enumerate(expected_by_text.values(), 1)
    )
