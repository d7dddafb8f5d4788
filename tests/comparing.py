"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from telemetry_marts.expected import load_expected_sql
from telemetry_marts.sources.schemas import FEED_SCHEMAS


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with one table per Parquet feed in the source directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in FEED_SCHEMAS:
        path = Path(source) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(name)
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = _as_arrow(result)
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as :func:`collect_sorted_rows`, with nulls first."""
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual_table = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _schema_signature(actual_table) == _schema_signature(expected)
    assert actual_table.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected)
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame, job: Callable[..., DataFrame], source: str
) -> None:
    """Assert that ``actual`` matches the job's SQL run on ``source``, ignoring extra columns."""
    expected = connect_duckdb(source).sql(load_expected_sql(job)).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign rows."""
    exact_keys = [
        (1, 0) if isinstance(value, float) else _nulls_first(value) for value in row
    ]
    return exact_keys, [value for value in row if isinstance(value, float)]


def _nulls_first(value: object) -> tuple:
    return (
        (0,)
        if value is None
        else (1, repr(value) if isinstance(value, (dict, list)) else value)
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
