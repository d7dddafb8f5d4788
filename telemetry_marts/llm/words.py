"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from telemetry_marts.llm.ragged import RaggedArray

# 2**64 divided by the golden ratio, the standard multiplier for hash mixing.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash the lowercased words. Blank text yields one empty word."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary).cast(pa.large_binary())
    word_bytes = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return RaggedArray.from_lengths(
        hashes[encoded.indices.to_numpy()], words.value_lengths().to_numpy()
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words, keeping duplicates. A shorter text is one shingle."""
    remaining_words = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = np.zeros(len(words.values), np.uint64)
    for offset in range(width):
        hashes += np.roll(words.values, -offset) * (remaining_words > offset)
        hashes *= GOLDEN_RATIO_MULTIPLIER
        hashes ^= hashes >> 32
    is_shingle_start = remaining_words >= width
    is_shingle_start[words.offsets[:-1]] = True
    return RaggedArray.from_lengths(
        hashes[is_shingle_start], np.maximum(words.lengths - width + 1, 1)
    )
