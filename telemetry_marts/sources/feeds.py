"""Locate raw feeds, read them and validate them against their declared schemas.

Every job takes a *source*, which is either:

* a folder containing ``<feed>.parquet``, ``<feed>.orc`` or ``<feed>.json`` (a file or a folder of
  files) for each feed;
* a mapping from feed name to a path or a DataFrame, such as ``spark.table(...)``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    NullType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from telemetry_marts.errors import FeedError
from telemetry_marts.files import SharedPath
from telemetry_marts.functions.times import DAY, MICROSECOND, start_of_day
from telemetry_marts.settings import Settings
from telemetry_marts.sources.schemas import EVENT_DATE, EVENT_TIME_COLUMNS, FEED_SCHEMAS

Source = str | os.PathLike | Mapping[str, DataFrame | str | os.PathLike]

FILE_FORMATS = ("parquet", "orc", "json")

# Maps each declared type to the source types that can be cast to it losslessly.
_CONVERTIBLE = {LongType(): IntegralType, TimestampType(): TimestampNTZType}


def has_feed(spark: SparkSession, source: Source, feed: str) -> bool:
    """Return whether the feed exists in the source, even if it is empty."""
    return _locate_feed(spark, source, feed) is not None


def select_feeds(spark: SparkSession, source: Source, feeds: Iterable[str]) -> Source:
    """Return a source mapping with only the given feeds, skipping any that are missing."""
    feed_inputs = {feed: _locate_feed(spark, source, feed) for feed in feeds}
    return {
        feed: feed_input
        for feed, feed_input in feed_inputs.items()
        if feed_input is not None
    }


def read_feed(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    """Read a feed and conform it to its declared schema.

    Raises:
        FeedError: The feed is missing, or a column is missing or has an incompatible type.
            Reading such a column as nulls would silently empty the dashboards.
    """
    return _conform_to_schema(_open_feed(spark, source, feed), feed)


def require_columns(spark: SparkSession, source: Source, feed: str) -> None:
    """Raise ``FeedError`` if a declared column appears in no record of a non-empty JSON feed.

    Exports omit null fields, so a single record cannot prove that a column is missing. A full scan
    runs only if a column is absent from the first records. Other formats carry their own schema,
    which :func:`read_feed` validates.
    """
    feed_input = _locate_feed(spark, source, feed)
    if (
        not isinstance(feed_input, (str, os.PathLike))
        or _file_format(feed_input) != "json"
    ):
        return
    lines_df = spark.read.text(os.fspath(feed_input)).filter("trim(value) != ''")
    missing_columns = set(FEED_SCHEMAS[feed].names) - set(lines_df.columns)
    for scan_df in (lines_df.limit(10_000), lines_df):
        keys_df = scan_df.select(F.explode(F.json_object_keys("value")).alias("name"))
        missing_columns -= {
            name
            for (name,) in keys_df.filter(keys_df["name"].isin(missing_columns))
            .distinct()
            .collect()
        }
        if not missing_columns or lines_df.isEmpty():
            return
    message = "; ".join(f"{feed}.{name} is missing" for name in sorted(missing_columns))
    raise FeedError(
        f"{message}. If it has no values, write it as null in at least one record."
    )


def read_between(
    spark: SparkSession,
    source: Source,
    feed: str,
    since: datetime,
    until: datetime | None = None,
) -> DataFrame:
    """Read an event feed over the UTC range ``[since, until)``, pruning other date partitions."""
    df = _open_feed(spark, source, feed)
    event_time = F.col(EVENT_TIME_COLUMNS[feed])
    if EVENT_DATE in df.columns:
        end_date = (until - MICROSECOND).date() if until else date.max
        df = df.filter(F.col(EVENT_DATE).between(since.date(), end_date))
    df = _conform_to_schema(df, feed).filter(event_time >= since)
    return df.filter(event_time < until) if until else df


def read_recent(
    spark: SparkSession, source: Source, feed: str, settings: Settings
) -> DataFrame:
    """Read an event feed from the start of the lookback window, with no upper bound."""
    return read_between(spark, source, feed, settings.lookback_start)


def read_lookback(
    spark: SparkSession, source: Source, feed: str, settings: Settings
) -> DataFrame:
    """Read an event feed's lookback window, excluding events at or after ``settings.as_of``."""
    return read_between(spark, source, feed, settings.lookback_start, settings.as_of)


def read_days(
    spark: SparkSession, source: Source, feed: str, start_date: date, end_date: date
) -> DataFrame:
    """Read an event feed for the UTC dates from ``start_date`` to ``end_date``, inclusive."""
    return read_between(
        spark, source, feed, start_of_day(start_date), start_of_day(end_date + DAY)
    )


def read_feed_stream(
    spark: SparkSession,
    landing_path: str,
    feed: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of one feed from a collector's landing folder and its subfolders."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(
        "recursiveFileLookup", True
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(
        landing_path, format=file_format, mode="FAILFAST", timeZone="UTC"
    )


def streamable_folder(spark: SparkSession, source: Source, feed: str) -> str:
    """Return the feed's path, validating that it is Parquet with all declared columns and types."""
    feed_input = _locate_feed(spark, source, feed)
    if (
        isinstance(feed_input, (str, os.PathLike))
        and _file_format(feed_input) == "parquet"
    ):
        actual = (
            spark.read.option("recursiveFileLookup", True)
            .parquet(os.fspath(feed_input))
            .dtypes
        )
        expected = [
            (field.name, field.dataType.simpleString()) for field in FEED_SCHEMAS[feed]
        ]
        if set(expected) <= set(actual):
            return os.fspath(feed_input)
    raise FeedError(f"{feed} is not in Parquet files with its declared columns")


def _locate_feed(
    spark: SparkSession, source: Source, feed: str
) -> DataFrame | str | os.PathLike | None:
    if isinstance(source, Mapping):
        return source.get(feed)
    paths = (
        f"{os.fspath(source).rstrip('/')}/{feed}.{extension}"
        for extension in FILE_FORMATS
    )
    return next((path for path in paths if SharedPath(spark, path).exists()), None)


def _open_feed(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    feed_input = _locate_feed(spark, source, feed)
    if feed_input is None:
        source_label = "the feeds given" if isinstance(source, Mapping) else source
        raise FeedError(f"Feed {feed} is not in {source_label}")
    if isinstance(feed_input, DataFrame):
        return feed_input
    return _read_files(spark, os.fspath(feed_input), FEED_SCHEMAS[feed])


def _file_format(path: str | os.PathLike) -> str:
    extension = os.fspath(path).rstrip("/").rpartition(".")[2]
    return extension if extension in FILE_FORMATS else "parquet"


def _read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if _file_format(path) == "json":
        # Exports omit null fields, so allow missing fields here but fail on malformed lines.
        return (
            spark.read.schema(schema)
            .options(mode="FAILFAST", timeZone="UTC")
            .json(path)
        )
    return spark.read.load(path, _file_format(path))


def _conform_to_schema(df: DataFrame, feed: str) -> DataFrame:
    expected = FEED_SCHEMAS[feed]
    if mismatches := list(_find_schema_mismatches(df.schema, expected, feed)):
        raise FeedError("; ".join(mismatches))
    if df.schema.simpleString() == expected.simpleString():
        return df
    return df.select(*_conform_fields(df, df.schema, expected))


def _find_schema_mismatches(
    actual: DataType, expected: DataType, field_path: str
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            child_path = f"{field_path}.{field.name}"
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, child_path
                )
            else:
                yield f"{child_path} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, field_path
        )
    elif actual != expected and not isinstance(
        actual, (NullType, _CONVERTIBLE.get(expected, ()))
    ):
        yield f"{field_path} is {actual.simpleString()}, expected {expected.simpleString()}"


def _conform_fields(
    parent: DataFrame | Column, actual: StructType, expected: StructType
) -> list[Column]:
    return [
        _conform_column(
            parent[field.name], actual[field.name].dataType, field.dataType
        ).alias(field.name)
        for field in expected
    ]


def _conform_column(column: Column, actual: DataType, expected: DataType) -> Column:
    """Match nested fields by name, widen integers and interpret TIMESTAMP_NTZ values as UTC."""
    if actual.simpleString() == expected.simpleString():
        return column
    if isinstance(actual, StructType):
        return F.when(
            column.isNotNull(), F.struct(*_conform_fields(column, actual, expected))
        )
    if isinstance(actual, ArrayType):
        return F.transform(
            column,
            lambda item: _conform_column(
                item, actual.elementType, expected.elementType
            ),
        )
    if isinstance(actual, TimestampNTZType):
        return F.concat(column.cast("string"), F.lit("Z")).cast(expected)
    return column.cast(expected)
