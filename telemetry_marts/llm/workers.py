"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from telemetry_marts.files import SharedPath
from telemetry_marts.llm.ragged import RaggedArray
from telemetry_marts.session import scratch_path

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are about 20 times the size of the text, so slice batches to bound memory use.
SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 1024

# Spark ends a batch just after it reaches this size, so most batches fit in a single slice.
BATCH_BYTES = SLICE_BYTES * 7 // 8
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` without requiring this library to be installed on the executors."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` without requiring this library to be installed on the executors.

    Each group is held in memory, so the grouping keys must bound its size.
    """
    _prepare_executors(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: function(group), schema)


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield slices bounded by ``text`` size and row count; an oversized text gets its own slice."""
    for batch in batches:
        offsets = RaggedArray.from_texts(batch["text"]).offsets
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")
                - 1
                - start
            )
            count = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, count)
            start += count


def _prepare_executors(spark: SparkSession) -> None:
    # Several copies of a batch are held off-heap, which at Spark's default batch size exceeds the
    # typical executor memory overhead. Don't override a size that the user has configured.
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        if package_dir.is_dir():
            archive = SharedPath(
                spark, f"{scratch_path(spark, 'library')}.zip"
            ).absolute()
            archive.write_bytes(_zip_package(package_dir))
            spark.sparkContext.addPyFile(str(archive))
        _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
