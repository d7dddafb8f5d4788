"""Test bucketed running totals, streaks and quantiles against pure-Python equivalents."""

import math
import random
import statistics
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from telemetry_marts.operators.ordered import running_totals, find_streaks
from telemetry_marts.operators.quantiles import (
    medians,
    percentile_rank,
    values_at_ranks,
)
from tests.comparing import sort_rows, collect_sorted_rows

KEYS = ("hot", "hot", "hot", "cold", None)

# Widths range from one row per bucket to all rows in a single bucket.
BUCKET_WIDTHS = (1, 7, 10_000)


def generate_keyed_positions(seed):
    rng = random.Random(seed)
    return [(rng.choice(KEYS), position) for position in range(300)]


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_running_totals(spark, width):
    rng = random.Random(0)
    rows = [
        (*row, rng.randint(-5, 5), rng.choice([None, row[1] % 97]))
        for row in generate_keyed_positions(1)
    ]
    expected = []
    for key, position, _, _ in rows:
        key_rows = [row for row in rows if row[0] == key]
        preceding_rows = [row for row in key_rows if row[1] < position]
        peak = max(
            (row[3] for row in preceding_rows if row[3] is not None), default=None
        )
        sums = (
            sum(row[2] for row in window_rows)
            for window_rows in (preceding_rows, key_rows)
        )
        expected.append((key, position, *sums, peak))

    df = spark.createDataFrame(rows, "key string, position int, amount int, peak int")
    bucket = F.floor(F.col("position") / width)
    result_df = running_totals(df, ["key"], "position", bucket, ["amount"], ["peak"])
    columns = ("key", "position", "amount_before", "amount_in_all", "peak_before")
    assert collect_sorted_rows(result_df.select(*columns)) == sort_rows(expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
@pytest.mark.parametrize("share_inside", [0.4, 0.95])
def test_streaks(spark, width, share_inside):
    rng = random.Random(0)
    falsy_flags = (False, None)
    rows = [
        (*row, rng.random() < share_inside or rng.choice(falsy_flags))
        for row in generate_keyed_positions(2)
    ]
    expected = []
    for key in set(KEYS):
        key_rows = [
            (position, bool(in_streak))
            for row_key, position, in_streak in rows
            if row_key == key
        ]
        for in_streak, group in groupby(key_rows, lambda row: row[1]):
            positions = [position for position, _ in group]
            next_position = next(
                (position for position, _ in key_rows if position > positions[-1]), None
            )
            if in_streak:
                expected.append(
                    (key, len(positions), positions[0], positions[-1], next_position)
                )

    df = spark.createDataFrame(rows, "key string, position int, inside boolean")
    bucket = F.floor(F.col("position") / width)
    result_df = find_streaks(df, ["key"], ["position"], bucket, F.col("inside"))
    boundary_exprs = (
        f"{name}.position AS {name}" for name in ("first", "last", "ended_by")
    )
    assert collect_sorted_rows(
        result_df.selectExpr("key", "length", *boundary_exprs)
    ) == sort_rows(expected)


@pytest.fixture
def samples():
    rng = random.Random(3)
    return {
        "wide": [
            int(rng.lognormvariate(8, 4)) * rng.choice([1, 1, -1]) for _ in range(501)
        ],
        "tied": [0] * 30 + [7] * 9 + [2**62],
        "one": [5],
        None: list(range(20)),
    }


@pytest.fixture
def sample_rows(spark, samples):
    rows = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    return spark.createDataFrame(
        [*rows, ("only nulls", None)], "key string, value bigint"
    )


def test_percentiles_are_exact(samples, sample_rows):
    percentiles = (1, 50, 95, 100)
    expected = [
        (key, len(values))
        + tuple(
            sorted(values)[math.ceil(Fraction(p, 100) * len(values)) - 1]
            for p in percentiles
        )
        for key, values in samples.items()
    ]
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    assert collect_sorted_rows(
        values_at_ranks(sample_rows, ["key"], "value", ranks)
    ) == sort_rows(expected)


def test_medians_average_the_two_middle_values(samples, sample_rows):
    expected = [
        (key, len(values), statistics.median(values)) for key, values in samples.items()
    ]
    assert collect_sorted_rows(
        medians(sample_rows, ["key"], "value", "median")
    ) == sort_rows(expected)
