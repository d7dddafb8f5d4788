"""Helpers for building small test feeds. Columns omitted from a row default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from telemetry_marts.settings import Settings
from telemetry_marts.sources.schemas import FEED_SCHEMAS

Rows = Iterable[Mapping[str, Any]]

FIXED_SETTINGS = Settings(as_of=datetime(2024, 2, 3))
AS_OF = FIXED_SETTINGS.as_of
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def at(text: str) -> datetime:
    """Parse an ISO date and time as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_arrow_feed(feed: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(FEED_SCHEMAS[feed]))


def make_feed_df(spark: SparkSession, feed: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_feed(feed, rows), FEED_SCHEMAS[feed])


def make_source(spark: SparkSession, **feeds: Rows) -> dict[str, DataFrame]:
    """Build an in-memory source with the given rows; all other feeds are empty."""
    return {
        feed: make_feed_df(spark, feed, feeds.get(feed, ())) for feed in FEED_SCHEMAS
    }


def write_feeds(output_dir: Path, feeds: Mapping[str, Rows]) -> str:
    """Write the given rows to a Parquet source directory; all other feeds are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEED_SCHEMAS:
        pq.write_table(
            make_arrow_feed(feed, feeds.get(feed, ())), output_dir / f"{feed}.parquet"
        )
    return str(output_dir)


def log_event(
    category: str,
    status: str | None,
    time: datetime | None,
    resource: str | None = "ws",
    **payload,
) -> dict[str, Any]:
    """Build a diagnostics row with no ingestion delay."""
    return {
        "time_generated": time,
        "category": category,
        "status_s": status,
        "properties_s": json.dumps(payload),
        "resource_id": resource,
        "time_received": time or AS_OF,
    }


def make_listing_line(
    line_id: int, listing: str, polled_at: datetime, **body
) -> dict[str, Any]:
    body_json = json.dumps(body)
    return {
        "line_id": line_id,
        "listing": listing,
        "polled_at": polled_at,
        "body": body_json,
    }
