"""Test interval operators against pure-Python reference implementations."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from telemetry_marts.functions.times import MICROSECOND, MINUTE
from telemetry_marts.operators.intervals import (
    concurrency_steps,
    merge_spans,
    spans_by_slot,
    split_by_day,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.feeds import AS_OF, at

INTERVAL_SCHEMA = "key string, start_time timestamp, end_time timestamp"


def test_split_by_day_clips_to_period_and_drops_empty_intervals(spark, large_cluster):
    intervals = [
        ("long", at("1970-01-01"), at("2200-01-01")),
        ("to midnight", at("2024-01-04 23:00"), at("2024-01-05")),
        ("backwards", at("2024-01-05"), at("2024-01-04 12:00")),
        ("before", at("2024-01-03"), at("2024-01-04 06:00")),
        ("open", at("2024-01-05"), None),
    ]
    period = at("2024-01-04 06:00"), at("2024-01-05 06:00")
    assert collect_sorted_rows(
        split_by_day(spark.createDataFrame(intervals, INTERVAL_SCHEMA), *period, "day")
    ) == [
        ("long", at("2024-01-04 06:00"), at("2024-01-05"), date(2024, 1, 4)),
        ("long", at("2024-01-05"), at("2024-01-05 06:00"), date(2024, 1, 5)),
        ("to midnight", at("2024-01-04 23:00"), at("2024-01-05"), date(2024, 1, 4)),
    ]


def test_concurrency_counts_half_open_intervals(spark):
    rng = random.Random(0)
    starts = [AS_OF + rng.randrange(60) * 5 * MINUTE for _ in range(200)]
    intervals = [
        (
            rng.choice(["a", "a", None]),
            start,
            start + rng.choice([-5, 0, 5, 15, 200]) * MINUTE,
        )
        for start in starts
    ]
    valid_intervals = [
        (key, start, end) for key, start, end in intervals if start < end
    ]
    expected = {
        (
            key,
            instant,
            sum(
                other_key == key and start <= instant < end
                for other_key, start, end in valid_intervals
            ),
        )
        for key, *endpoints in valid_intervals
        for instant in endpoints
    }
    steps_df = concurrency_steps(
        spark.createDataFrame(intervals, INTERVAL_SCHEMA), ["key"]
    )
    assert collect_sorted_rows(
        steps_df.select("key", "instant", "active")
    ) == sort_rows(expected)


@pytest.mark.parametrize("gap", [MINUTE, 30 * MINUTE])
def test_sessions_split_only_when_inactivity_exceeds_gap(spark, gap):
    rng = random.Random(0)
    times, sessions = [AS_OF], [[AS_OF]]
    for _ in range(200):
        inactivity = rng.choice([0 * gap, gap / 3, gap, gap + MICROSECOND, 5 * gap])
        times.append(times[-1] + inactivity)
        if inactivity > gap:
            sessions.append([])
        sessions[-1].append(times[-1])

    events_df = spark.createDataFrame(
        [("a", time) for time in times], "key string, time timestamp"
    )
    spans_df = spans_by_slot(
        events_df, ["key"], "time", gap, F.count("*").alias("events")
    )
    assert collect_sorted_rows(merge_spans(spans_df, ["key"], gap, ["events"])) == [
        ("a", session[0], session[-1], len(session)) for session in sessions
    ]
