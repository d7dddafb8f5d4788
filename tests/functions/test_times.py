"""Tests for epoch conversions, time buckets and cron schedules."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from telemetry_marts.functions import times
from telemetry_marts.functions.cron import scheduled_times, with_schedule
from tests.comparing import collect_sorted_rows
from tests.feeds import EPOCH, at

MAX_INT64 = 2**63 - 1


def values(spark, *columns):
    aliased = (column.alias(f"value_{index}") for index, column in enumerate(columns))
    return collect_sorted_rows(spark.range(1).select(*aliased))[0]


def long(value):
    return F.lit(value).cast("bigint")


def test_out_of_range_epochs_return_null(spark):
    max_epoch_ms = times.MAX_EPOCH_MS
    epochs = (0, -max_epoch_ms, max_epoch_ms + 1, -MAX_INT64 - 1, None)
    assert values(spark, *(times.from_epoch_ms(long(epoch)) for epoch in epochs)) == (
        EPOCH,
        EPOCH - timedelta(milliseconds=max_epoch_ms),
        None,
        None,
        None,
    )


def test_elapsed_ms_requires_two_valid_timestamps(spark):
    pairs = [
        (1_000, 61_000),
        (61_000, 1_000),
        (1_000, 0),
        (0, 1_000),
        (None, 1),
        (-5, MAX_INT64),
    ]
    durations = values(
        spark, *(times.elapsed_ms(long(start), long(end)) for start, end in pairs)
    )
    assert durations == (60_000, -60_000, None, None, None, None)


@pytest.mark.parametrize(
    ("time", "hour", "week"),
    [
        ("2024-01-21 23:59:59.999999", "2024-01-21 23:00", date(2024, 1, 15)),
        ("2024-01-22 00:00", "2024-01-22 00:00", date(2024, 1, 22)),
        ("1969-12-31 23:59:59.999999", "1969-12-31 23:00", date(1969, 12, 29)),
    ],
)
def test_time_buckets_use_utc_in_any_session_time_zone(
    spark, large_cluster, time, hour, week
):
    timestamp = F.lit(at(time))
    buckets = (
        times.utc_hour(timestamp),
        times.utc_day(timestamp),
        times.utc_week(timestamp),
    )
    assert values(spark, *buckets) == (at(hour), at(time).date(), week)


def test_time_bucket_size_must_be_whole_seconds(spark):
    with pytest.raises(ValueError, match="whole seconds"):
        times.time_bucket_index("time", timedelta(milliseconds=1_500))


def test_scheduled_times_on_friday_and_saturday(spark):
    expected = {
        "0 30 2,14,2 * * ?": ["05 02:30", "05 14:30", "06 02:30", "06 14:30"],
        "0 0 6 ? * MON-FRI": ["05 06:00"],
        "0 59 23 ? * SAT": ["06 23:59"],
        "0 0 6 ? * SUN": [],
        **dict.fromkeys(
            ["0 0 6 ? * FRI-MON", "0 0 24 * * ?", "0 0 6 ? * mon", "daily", ""]
        ),
    }
    crons = with_schedule(
        spark.createDataFrame([(cron,) for cron in expected], ["cron"]), "cron"
    )
    days = F.lit([date(2024, 1, 5), date(2024, 1, 6)])
    due_times = F.when(
        F.isnotnull("schedule"), scheduled_times(F.col("schedule"), days)
    )
    actual = collect_sorted_rows(crons.select("cron", due_times.alias("due")))
    assert {
        cron: due and [f"{time:%d %H:%M}" for time in due] for cron, due in actual
    } == expected
