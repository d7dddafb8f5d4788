"""Fixed-length feature vectors for linear models, from text of any language or length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from telemetry_marts.llm.ragged import RaggedArray
from telemetry_marts.llm.words import hash_shingles, hash_words

WORD_BUCKETS = 2048
REPEAT_NGRAM_SIZES = (1, 2, 5)
FEATURE_COUNT = WORD_BUCKETS + 256 + len(REPEAT_NGRAM_SIZES) + 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text. Each feature is the square root of a ratio in [0, 1].

    The ratios are hashed word frequencies, byte frequencies, word n-gram repetition ratios, the
    fraction of words equal to the previous word, the inverse word count, and words per byte.
    """
    text_bytes = RaggedArray.from_texts(texts)
    words = hash_words(texts)
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.offsets[:-1]] = False
    ratios = np.column_stack(
        [
            _bucket_frequencies(words, WORD_BUCKETS),
            _bucket_frequencies(text_bytes, 256),
            *(_repetition_ratio(hash_shingles(words, n)) for n in REPEAT_NGRAM_SIZES),
            np.bincount(words.owners, repeats_previous, len(words)) / words.lengths,
            1 / words.lengths,
            words.lengths / (text_bytes.lengths + 1),
        ]
    )
    return np.sqrt(ratios, dtype=np.float32)


def _bucket_frequencies(rows: RaggedArray, num_buckets: int) -> np.ndarray:
    """Return the fraction of each row's values per bucket. ``num_buckets`` must be a power of two."""
    flat_indices = rows.owners * num_buckets
    flat_indices += (rows.values & (num_buckets - 1)).astype(np.int32)
    counts = np.bincount(flat_indices, minlength=len(rows) * num_buckets).reshape(
        len(rows), num_buckets
    )
    return counts / np.maximum(rows.lengths, 1)[:, None]


def _repetition_ratio(hashes: RaggedArray) -> np.ndarray:
    sorted_keys = np.sort(hashes.owners.astype(np.uint64) << 44 | hashes.values >> 20)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return (
        np.bincount((duplicates >> 44).astype(np.int64), minlength=len(hashes))
        / hashes.lengths
    )
