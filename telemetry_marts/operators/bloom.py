"""Bloom filters for prefiltering a large table by a set of keys before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter has one 64-bit word per few keys, capped at a size that is safe to broadcast. Beyond that
# cap, more keys raise the false positive rate; there are never false negatives.
KEYS_PER_WORD = 4
BITS_PER_KEY = 3
MAX_WORDS = 2**21

# Building a filter shuffles one row per key. Above FEW_KEYS the broadcast cost matters too, so the
# filter is only worthwhile if there are several input rows per key.
FEW_KEYS = 50_000
MIN_ROWS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter over the ``key`` values in ``keys_df``, as a broadcast table of bounded size.

    Args:
        key_count: The number of keys, if known; used to avoid oversizing the filter.
    """

    def __init__(
        self, keys_df: DataFrame, key: Column, key_count: int | None = None
    ) -> None:
        self._size = (
            MAX_WORDS
            if key_count is None
            else min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
        )
        word_index, mask = self._bits_of(key)
        self._words = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._sifted(df, key, "left_semi")

    def impossible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows that definitely don't match: the complement of :meth:`possible`."""
        return self._sifted(df, key, "left_anti")

    def _sifted(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        word_index, mask = self._bits_of(key)
        might_contain = (self._words["_word"] == word_index) & (
            self._words["_bits"].bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self._words), might_contain, how)

    def _bits_of(self, key: Column) -> tuple[Column, Column]:
        """Return the word index and bit mask for a key."""
        hashed = F.xxhash64(key)
        shifts = (
            F.shiftrightunsigned(hashed, 58 - 6 * n) % 64 for n in range(BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.expr("1L"), shift.cast("int"))
            for shift in shifts
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return F.pmod(hashed, F.lit(self._size)), mask


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys may be in ``keys_df``. The key types must match."""
    return BloomFilter(keys_df, F.struct(*keys)).possible(df, F.struct(*keys))


def maybe_bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`bloom_prefilter`, or return ``df`` if the filter would cost more than it saves.

    Both DataFrames are counted, so they should be materialized or cached.
    """
    key_count = keys_df.count()
    cost_in_rows = key_count if key_count <= FEW_KEYS else MIN_ROWS_PER_KEY * key_count
    if df.count() < cost_in_rows:
        return df
    return bloom_prefilter(df, keys_df, keys)
