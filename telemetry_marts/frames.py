"""Utilities for creating, sizing, repartitioning and materializing DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce, wraps
from typing import Any, ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetry_marts.files import SharedPath
from telemetry_marts.session import scratch_path

SMALL_WRITE_TASKS = 8

# Target size of each hash bucket, assuming all rows fall into a single output partition.
SLICE_BYTES = 64 * 2**20
MAX_WRITE_SLICES = 65_536

Arguments = ParamSpec("Arguments")

_scratch_paths: ContextVar[list[str]] = ContextVar("steps_made")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer recognizes as empty."""
    nullable_schema = schema.toNullable()
    return (
        spark.range(0)
        .select(F.lit(None).cast(nullable_schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of job status rows without starting Python workers."""
    rows_array = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``. It ignores filters, so often overestimates."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def gathered_by(rows: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` so that a partitioned write produces few, moderately sized files.

    Rebalancing splits skewed partitions across tasks. However, it would coalesce a small DataFrame
    into a single task that spends most of its time opening files.
    """
    if can_broadcast(rows):
        return rows.repartition(SMALL_WRITE_TASKS, column)
    return rows.hint("rebalance", column)


def distinct_gathered_by(rows: DataFrame, column: str) -> DataFrame:
    """Deduplicate and repartition as in :func:`gathered_by`, using one shuffle instead of two.

    Large partitions are split by row hash, so duplicates land in the same write task.
    """
    if can_broadcast(rows):
        return rows.repartition(SMALL_WRITE_TASKS, column).distinct()
    num_buckets = min(estimate_size_bytes(rows) // SLICE_BYTES + 1, MAX_WRITE_SLICES)
    bucket_col = unique_column_name(rows, "_slice")
    bucketed_df = rows.withColumn(
        bucket_col, F.pmod(F.xxhash64("*"), F.lit(num_buckets))
    )
    return bucketed_df.repartition(column, bucket_col).distinct().drop(bucket_col)


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new folder.

    Dictionary encoding is disabled for timestamp and binary (digest) columns, which rarely repeat.
    """
    plain_encoded_cols = (
        name for name, dtype in rows.dtypes if dtype in ("timestamp", "binary")
    )
    writer = rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain_encoded_cols}
    )
    writer.parquet(path, partitionBy=partition_by)


def write_and_count(rows: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write Parquet to a new folder and return the row count observed during the write."""
    observation = Observation()
    write_parquet(
        rows.observe(observation, F.count("*").alias("rows")), path, partition_by
    )
    return observation.get["rows"]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new scratch path for an intermediate result; see :func:`frees_its_steps`."""
    path = scratch_path(spark, "step")
    _scratch_paths.get([]).append(path)
    return path


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    path = new_scratch_path(rows.sparkSession)
    row_count = write_and_count(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and read it back.

    The result survives executor loss, has a truncated lineage and gives the planner an actual size.
    """
    return materialize_and_count(rows)[0]


def frees_its_steps(
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result, then delete the call's intermediate data."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        token = _scratch_paths.set(intermediate_paths := [])
        try:
            df = compute(*args, **kwargs)
        finally:
            _scratch_paths.reset(token)
        result = materialize(df)
        for path in intermediate_paths:
            SharedPath(df.sparkSession, path).remove()
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block, unless it is already cached."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
