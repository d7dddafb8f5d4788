"""Test per-group row selection and subtotals."""

import pytest
from pyspark.sql import functions as F

from telemetry_marts.operators.grouping import (
    greatest_per_key,
    top_per_key,
    with_subtotals,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def rows(spark):
    versions = [
        ("a", 2, None),
        ("a", 1, "old"),
        ("a", None, "z"),
        (None, 1, "x"),
        (None, 1, "y"),
    ]
    return spark.createDataFrame(versions, "key string, version int, value string")


def test_greatest_per_key_returns_entire_row_including_nulls(rows):
    assert collect_sorted_rows(greatest_per_key(rows, ["key"], ["version"])) == [
        (None, 1, "y"),
        ("a", 2, None),
    ]


def test_top_per_key_ranks_rows_within_each_key(rows):
    top_df = top_per_key(rows, ["key"], [F.desc("version"), "value"], 2, "rank")
    assert collect_sorted_rows(top_df.select("key", "rank", "value")) == [
        (None, 1, "x"),
        (None, 2, "y"),
        ("a", 1, None),
        ("a", 2, "old"),
    ]


def test_subtotals_distinguish_null_key_from_grand_total(rows):
    levels = {"key": ["key"], "all": []}
    assert collect_sorted_rows(with_subtotals(rows.drop("value"), levels)) == [
        ("all", None, 5),
        ("key", None, 2),
        ("key", "a", 3),
    ]
    assert collect_sorted_rows(with_subtotals(rows.drop("value").limit(0), levels)) == [
        ("all", None, 0)
    ]
