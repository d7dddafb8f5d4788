"""Split an archived feed into deliveries (batches of rows) in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.frames import cached
from telemetry_marts.functions.values import flag

# Maps each feed to the column that orders its rows by arrival at the collector.
ARRIVAL_COLUMNS = {
    "raw_diagnostics": "time_received",
    "raw_query_history": "end_time",
    "raw_listing_lines": "line_id",
}


def split_at_boundaries(
    rows: DataFrame, feed: str, cuts: Sequence[Column | datetime]
) -> list[DataFrame]:
    """Split rows at ascending, exclusive upper bounds; the last delivery holds the remainder."""
    arrival = F.col(ARRIVAL_COLUMNS[feed])
    deliveries, remaining = [], rows
    for boundary in cuts:
        deliveries.append(remaining.filter(arrival < boundary))
        remaining = rows.filter((arrival >= boundary) | arrival.isNull())
    return [*deliveries, remaining]


@contextmanager
def split_near_end(
    rows: DataFrame, feed: str, cuts: Sequence[datetime]
) -> Iterator[list[DataFrame]]:
    """Yield a large backlog and small incremental deliveries using :func:`split_at_boundaries`.

    Rows outside the backlog are cached for the duration of the ``with`` block, so their
    deliveries share one scan of the archive.
    """
    if not cuts:
        yield [rows]
        return
    backlog, recent = split_at_boundaries(rows, feed, cuts[:1])
    with cached(recent):
        yield [backlog, *split_at_boundaries(recent, feed, cuts[1:])]


def split_evenly(rows: DataFrame, feed: str, num_splits: int) -> list[DataFrame]:
    """Split rows into ``num_splits`` deliveries of roughly equal size, in arrival order."""
    return split_at_boundaries(rows, feed, _quantile_boundaries(rows, feed, num_splits))


def delivery_index(rows: DataFrame, feed: str, num_splits: int) -> Column:
    """Return the zero-based index of the :func:`split_evenly` delivery containing each row."""
    arrival = F.col(ARRIVAL_COLUMNS[feed])
    return sum(
        (
            1 - flag(arrival < boundary)
            for boundary in _quantile_boundaries(rows, feed, num_splits)
        ),
        F.lit(0),
    )


def _quantile_boundaries(rows: DataFrame, feed: str, num_splits: int) -> list[Column]:
    if num_splits < 1:
        raise ValueError(f"There must be at least one delivery, got {num_splits}")
    arrival = ARRIVAL_COLUMNS[feed]
    fractions = [i / num_splits for i in range(1, num_splits + 1)]
    (quantiles,) = rows.agg(
        F.percentile_approx(F.col(arrival).cast("bigint"), fractions, 100)
    ).first()
    return [
        F.lit(value).cast(rows.schema[arrival].dataType)
        for value in (quantiles or [])[:-1]
    ]
