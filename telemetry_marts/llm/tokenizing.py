"""Tokenize text with a ``tokenizers`` vocabulary file, caching the ids of each distinct word.

Most tokenizers never merge across the whitespace before a word or the punctuation after it, so text
can be split at those boundaries and the chunks' ids concatenated. A few chunks make up most of any
corpus, so each worker caches their ids and calls the tokenizer only on cache misses.
"""

from __future__ import annotations

import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from telemetry_marts.errors import UsageError
from telemetry_marts.llm.ragged import RaggedArray

# Per-worker cache limit. When it is exceeded, the least frequently used half of the chunks is evicted.
MEMORY_BYTES = 48 * 2**20
CHUNKS_PER_CALL = 256

# UTF-8 bytes that never start a whitespace character; C2 and E1 to E3 may.
NON_WHITESPACE_BYTES = bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})

# Text may be split between any byte in the first set and any in the second. A boundary is used only
# if it preserves the token ids of a probe string that contains every sequence of three fragments.
SplitBoundary = tuple[bytes, bytes]
SPLIT_BOUNDARIES = (
    (b" ", NON_WHITESPACE_BYTES),
    (b"\n", NON_WHITESPACE_BYTES),
    (string.ascii_letters.encode(), b',.;:!?"#$%&*)]'),
)
PROBE_FRAGMENTS = (
    "of",
    "The",
    "é",
    "12",
    ".",
    "'s",
    " ",
    "  ",
    "\n",
    "\t",
    " the",
    "\xa0",
)


@dataclass(frozen=True)
class Vocabulary:
    """Encodes text as token ids. Special token strings in the input are treated as ordinary text.

    Attributes:
        path: A ``tokenizers`` JSON file, available at the same path on every node.
        end_id: An end-of-sequence token id to append to every document.
    """

    path: str
    end_id: int | None = None

    @classmethod
    def named(
        cls, file: str, end_id: int | None = None, folder: str | None = None
    ) -> Vocabulary:
        """Create a vocabulary from a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise UsageError(f"Set TOKENIZER_DIR to the folder that holds {file}")
        return cls(os.path.join(folder, file), end_id)

    def largest_id(self) -> int:
        return max(
            self.end_id or 0, *Tokenizer.from_file(self.path).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        ids = _get_encoder(self.path).encode(texts)
        return ids if self.end_id is None else ids.each_ending_in(self.end_id)


class _ChunkEncoder:
    """A tokenizer with a size-bounded LFU cache of encoded chunks."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunks = pa.array([], pa.large_string())
        self._ids = self._ask_tokenizer(self._chunks)
        self._times_met = np.empty(0, np.int32)
        self._seams = _build_boundary_table(
            list(filter(self._can_cut_at, SPLIT_BOUNDARIES))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        chunks, chunk_offsets = _split_into_chunks(texts, self._seams)
        distinct = chunks.dictionary_encode()
        ids = self._recall(distinct.dictionary).take(distinct.indices.to_numpy())
        return RaggedArray(ids.values, ids.offsets[chunk_offsets])

    def _recall(self, distinct: pa.Array) -> RaggedArray:
        input_indices = pc.index_in(self._chunks, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        self._times_met[hits] += 1
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(distinct.take(misses))
        ids = self._ids.take(cache_indices)
        while self._chunks.nbytes + self._ids.values.nbytes > MEMORY_BYTES:
            self._forget_half()
        pa.default_memory_pool().release_unused()
        return ids

    def _learn(self, chunks: pa.Array) -> None:
        self._ids = self._ids.followed_by(self._ask_tokenizer(chunks))
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._times_met = np.concatenate(
            [self._times_met, np.ones(len(chunks), np.int32)]
        )

    def _forget_half(self) -> None:
        top_indices = np.argsort(-self._times_met, kind="stable")[
            : len(self._chunks) // 2
        ]
        self._chunks, self._ids = self._chunks.take(top_indices), self._ids.take(
            top_indices
        )
        self._times_met = self._times_met[top_indices] // 2

    def _ask_tokenizer(self, chunks: pa.Array) -> RaggedArray:
        values = [np.empty(0, "<u4")]
        lengths = [np.empty(0, np.int64)]
        for batch in batched(chunks.to_numpy(zero_copy_only=False), CHUNKS_PER_CALL):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            values.append(np.array(encoded.ids, "<u4"))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return RaggedArray.from_lengths(np.concatenate(values), np.concatenate(lengths))

    def _can_cut_at(self, boundary: SplitBoundary) -> bool:
        probe = "".join(map("".join, product(PROBE_FRAGMENTS, repeat=3)))
        chunks, _ = _split_into_chunks(
            pa.array([probe]), _build_boundary_table([boundary])
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        return self._ask_tokenizer(chunks).values.tolist() == expected_ids


@lru_cache(maxsize=2)
def _get_encoder(path: str) -> _ChunkEncoder:
    return _ChunkEncoder(path)


def _build_boundary_table(boundaries: Sequence[SplitBoundary]) -> np.ndarray:
    """Build a Boolean lookup table of split boundaries, indexed by byte pair as a little-endian uint16."""
    table = np.zeros((256, 256), bool)
    for left_bytes, right_bytes in boundaries:
        table[np.ix_(list(right_bytes), list(left_bytes))] = True
    return table.ravel()


def _split_into_chunks(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the given boundaries. Whitespace at a boundary stays with the following word.

    Returns:
        A flat array of all chunks, and the offsets that delimit each text's chunks.
    """
    text_bytes = RaggedArray.from_texts(texts)
    data = text_bytes.values
    is_split = np.zeros(len(data) + 1, bool)
    byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=[1])
    positions = np.flatnonzero(boundary_table[byte_pairs])
    is_split[positions + (data[positions] > 0x20)] = True
    is_split[text_bytes.offsets] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(splits, text_bytes.offsets)
