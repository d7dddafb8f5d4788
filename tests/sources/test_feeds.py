"""Tests for feed discovery and schema enforcement."""

import json

import pytest
from pyspark.sql import functions as F

from telemetry_marts import FeedError, Refresh, read_feed
from telemetry_marts.plans.tables import TABLES
from telemetry_marts.sources.schemas import FEED_SCHEMAS
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.feeds import FIXED_SETTINGS, at, make_feed_df

SETTINGS = {"name": "load", "schedule": {"cron": "0 0 6 * * ?"}, "timeout_seconds": 60}


@pytest.fixture
def jobs(spark):
    return make_feed_df(
        spark, "raw_jobs", [{"job_id": 1, "settings": SETTINGS}, {"job_id": 2}]
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_feed_round_trips_in_each_file_format(spark, jobs, tmp_path, file_format):
    jobs.write.save(str(tmp_path / f"raw_jobs.{file_format}"), file_format)
    assert_same_rows(read_feed(spark, tmp_path, "raw_jobs"), jobs)


def test_columns_are_matched_by_name_and_upcast(spark, jobs):
    settings = (
        F.col("settings").dropFields("name").withField("name", F.col("settings.name"))
    )
    reordered_df = jobs.select(
        F.lit("ignored").alias("extra"),
        settings.withField("extra", F.lit(1)).alias("settings"),
        F.col("job_id").cast("int"),
    )
    assert_same_rows(read_feed(spark, {"raw_jobs": reordered_df}, "raw_jobs"), jobs)


def test_timestamp_ntz_is_read_as_utc_regardless_of_session_time_zone(
    spark, large_cluster
):
    lines_df = spark.sql(
        "SELECT 1 line_id, 'jobs' listing, TIMESTAMP_NTZ '2024-01-05 10:00:00.000001' polled_at,"
        " NULL body"
    )
    result_df = read_feed(spark, {"raw_listing_lines": lines_df}, "raw_listing_lines")
    assert collect_sorted_rows(result_df) == [
        (1, "jobs", at("2024-01-05 10:00:00.000001"), None)
    ]


def test_error_lists_every_schema_mismatch(spark, jobs):
    invalid_df = jobs.select(
        F.col("job_id").cast("string"),
        F.col("settings").dropFields("name").alias("settings"),
    )
    with pytest.raises(FeedError) as exc_info:
        read_feed(spark, {"raw_jobs": invalid_df}, "raw_jobs")
    assert str(exc_info.value) == (
        "raw_jobs.job_id is string, expected bigint; raw_jobs.settings.name is missing"
    )


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(FeedError, match="raw_jobs is not in"):
        read_feed(spark, tmp_path, "raw_jobs")


def test_refresh_fails_when_column_is_missing_from_all_json_records(marts, tmp_path):
    def refresh(*records):
        (tmp_path / "raw_clusters.json").write_text("\n".join(map(json.dumps, records)))
        (result,) = Refresh(marts, FIXED_SETTINGS).from_feeds(
            tmp_path, [TABLES["clusters"]]
        )
        return result.row_count

    record_without_state = dict.fromkeys(
        set(FEED_SCHEMAS["raw_clusters"].names) - {"state"}
    )
    with pytest.raises(FeedError, match=r"^raw_clusters.state is missing\."):
        refresh(record_without_state)
    assert marts.state("bronze", "clusters") is None
    assert refresh() == 0
    assert refresh(record_without_state, *[{}] * 20_000, {"state": "ERROR"}) == 20_002
