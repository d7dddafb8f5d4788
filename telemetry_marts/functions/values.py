"""Column helpers for indicator flags, aggregates and JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def count_equal(column: ColumnOrName, label: str) -> Column:
    """Count the rows in a group where ``column`` exactly equals ``label``."""
    return F.count_if(as_column(column) == label)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate per column, aliased to its name and 0 if it has no non-null values."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]


def exact_sum(value: ColumnOrName) -> Column:
    """Sum integers as decimals, so the result neither overflows nor depends on row order."""
    return F.sum(as_column(value).cast("decimal(38, 0)"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def as_json(value: ColumnOrName) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def array_as_json(items: ColumnOrName) -> Column:
    """Serialize an array to JSON, returning null if it is null or empty."""
    return F.when(F.size(items) > 0, as_json(items))
