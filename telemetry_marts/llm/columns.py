"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key(*extra_cols: Column) -> Column:
    """Build a compact, non-null key from the document ID, text and ``extra_cols``.

    Duplicate texts with different IDs get different keys, so they do not create a hot key.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed values."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark may inline a named column into the lambda of an array function and re-evaluate it for
    every element, which makes a linear expression quadratic in the length of the text.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array using an associative function.

    The stride doubles with each pass. Appending to a growing array instead would be quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return F.aggregate(
        index_range(F.ceil(F.log2(F.size(values))).cast("int")), values, scan_step
    )
