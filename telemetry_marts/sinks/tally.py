"""Incremental sum, min and max aggregates, with an update cost proportional to the batch size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.sinks.saved_table import Batch, Dates, SavedTable


class PartialAggregateTable:
    """A saved table of partial aggregates per key, merged on read.

    Each batch appends its partial aggregates without looking up existing ones, even for
    late-arriving data. Compaction merges the partial aggregates of each key over time.

    Args:
        measures: Maps each column to the SQL aggregate that merges it: 'sum', 'min' or 'max'.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None,
        keys: Sequence[str],
        **measures: str,
    ) -> None:
        self._keys = list(keys)
        self._stored_keys = [*keys, date_column] if date_column else self._keys
        self._figures = list(measures)
        self._aggregates = [
            f"{agg_func}({name}) AS {name}" for name, agg_func in measures.items()
        ]
        self.parts = SavedTable(spark, path, date_column, fold=self._folded)

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Pre-aggregate and append ``df``, which must have the key, date and measure columns."""
        self.parts.append(self._folded(df), batch)

    def add_unfolded(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` without pre-aggregating it, to avoid a shuffle.

        Prefer this to :meth:`add` when most keys have only one or two rows. Each measure must
        already have the result type of its aggregate.
        """
        self.parts.append(df.select(*self._stored_keys, *self._figures), batch)

    def as_sql(self, dates: Dates | None = None) -> str:
        """Return a subquery that merges the current partial aggregates into one row per key."""
        columns = ", ".join(self._keys + self._aggregates)
        keys = ", ".join(self._keys)
        return f"(SELECT {columns} FROM {self.parts.as_sql(dates)} GROUP BY {keys})"

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._stored_keys).agg(*map(F.expr, self._aggregates))
