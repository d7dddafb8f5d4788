"""Pack documents into fixed-length training sequences, splitting as few as possible.

Each task runs bounded-space online best-fit (Csirik and Johnson, "Bounded Space On-Line Bin
Packing: Best Is Better than First", 2001) over its own partition. No shuffle is needed, and a task
holds only its open sequences and a small buffer of pieces in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.llm.columns import select_id_and_text
from telemetry_marts.llm.tokenizing import Vocabulary
from telemetry_marts.llm.workers import Batches, map_batches, slice_text_batches

ID_BYTES = 4
TOKENS_PER_BATCH = 2**20

PLACEMENT_DDL = "struct<doc_id long, piece int, start long, length long, offset long>"
PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "offset": "int64",
    }
)


class Piece(NamedTuple):
    """A tokenized document, or one chunk of a document that exceeds the sequence length."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Partially filled sequences, indexed by remaining capacity.

    Bit ``n`` of a bitmask is set if some bin has space for exactly ``n`` more tokens, so the best
    fit for a piece is the lowest set bit at or above its length.
    """

    def __init__(self) -> None:
        self._by_room: dict[int, list[list[Piece]]] = defaultdict(list)
        self._rooms = 0
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def put(self, pieces: list[Piece], free_space: int) -> None:
        self._by_room[free_space].append(pieces)
        self._rooms |= 1 << free_space
        self._count += 1

    def has_room_for(self, length: int) -> bool:
        return self._rooms.bit_length() > length

    def take_fullest(self, min_space: int = 0) -> tuple[list[Piece], int]:
        """Pop the fullest bin with at least ``min_space`` free; return it and its free space."""
        eligible_mask = self._rooms >> min_space
        free_space = min_space + (eligible_mask & -eligible_mask).bit_length() - 1
        pieces = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._rooms ^= 1 << free_space
        self._count -= 1
        return pieces, free_space


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Assign each piece, in input order, to the best-fitting open bin.

    If none fits and ``open_bins`` bins are already open, the fullest is closed to free a slot.
    """
    bins = OpenBins()
    for piece in pieces:
        bin_pieces, free_space = [], capacity
        if bins.has_room_for(piece.length):
            bin_pieces, free_space = bins.take_fullest(piece.length)
        bin_pieces.append(piece)
        if free_space == piece.length:
            yield bin_pieces
            continue
        if len(bins) == open_bins:
            yield bins.take_fullest()[0]
        bins.put(bin_pieces, free_space - piece.length)
    while bins:
        yield bins.take_fullest()[0]


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    open_bins: int = 1024,
    lookahead: int = 2048,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, using every token exactly once.

    Only documents longer than a sequence are split: the first piece holds the remainder and the
    rest are full length. A null or empty text yields just the end id, or a zero-length piece if
    there is no end id. Rows with null or duplicate ids are packed normally, and equal-length pieces
    are packed in input order. Only the id and text are read, and an empty corpus returns no rows.

    Args:
        open_bins: Maximum number of open sequences per task.
        lookahead: Number of pieces to buffer and sort longest first, which reduces unused space.
            With 1, pieces are packed in input order.

    Returns:
        One row per sequence with ``sequence_id``, ``n_tokens``, ``doc_ids``, ``ids`` (little-endian
        unsigned 32-bit integers) and ``pieces``. Each piece has its ``doc_id``, its index as
        ``piece``, its ``start`` in the document, its ``length`` and its ``offset`` in the sequence.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise UsageError("capacity, open_bins and lookahead must be at least 1")

    def pack_partition(batches: Batches) -> Batches:
        pieces = _sort_longest_first(
            _tokenize_into_pieces(batches, vocabulary, capacity), lookahead
        )
        sequences = pack_best_fit(pieces, capacity, open_bins)
        return map(
            _to_record_batch, batched(sequences, TOKENS_PER_BATCH // capacity + 1)
        )

    schema = f"pieces array<{PLACEMENT_DDL}>, ids binary"
    return map_batches(select_id_and_text(documents), pack_partition, schema).select(
        F.monotonically_increasing_id().alias("sequence_id"),
        F.expr(f"length(ids) div {ID_BYTES} AS n_tokens"),
        F.col("pieces.doc_id").alias("doc_ids"),
        "ids",
        "pieces",
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``ids``."""
    piece_token_ids = F.expr(
        f"substring(ids, int(offset * {ID_BYTES}) + 1, int(length * {ID_BYTES}))"
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", piece_token_ids
    )


def _tokenize_into_pieces(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Iterator[Piece]:
    for batch in slice_text_batches(batches):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"])
        ):
            first_end = len(token_ids) % capacity or min(len(token_ids), capacity)
            for piece_index, end in enumerate(
                range(first_end, len(token_ids) + 1, capacity)
            ):
                start = max(end - capacity, 0)
                yield Piece(
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )


def _sort_longest_first(pieces: Iterable[Piece], lookahead: int) -> Iterator[Piece]:
    for buffer in batched(pieces, lookahead):
        yield from sorted(buffer, key=lambda piece: -piece.length)


def _to_record_batch(sequences: Iterable[list[Piece]]) -> pa.RecordBatch:
    placements, token_ids = [], []
    for pieces in sequences:
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        placements.append(
            [
                (p.doc_id, p.number, p.start, p.length, offset)
                for p, offset in zip(pieces, offsets)
            ]
        )
        token_ids.append(b"".join(piece.ids for piece in pieces))
    return pa.record_batch(
        {
            "pieces": pa.array(placements, pa.list_(PLACEMENT_TYPE)),
            "ids": pa.array(token_ids, pa.binary()),
        }
    )
