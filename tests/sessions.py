"""Context managers that temporarily reconfigure the shared SparkSession in tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from telemetry_marts.operators import joins


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session config values and restore the originals on exit."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def as_on_a_large_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable auto broadcast joins, lower the key skew threshold and set a non-UTC time zone."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with session_conf(spark, conf), patch.object(joins, "ROWS_PER_SLICE", 5):
        yield
