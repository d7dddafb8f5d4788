"""Compressed storage for token ids, with random access to individual documents.

Each document is one Zstandard frame. Short frames compress poorly on their own, so all share a
dictionary that is trained on serialized id arrays. A store has this layout::

    manifest.json    id width, SHA-256 of the dictionary, and the ordered list of frame files
    dictionary       the shared compression dictionary
    frames/*.zst     concatenated frames; ``zstd -d -D dictionary`` yields raw little-endian ids
    index/           Parquet: each document's file, byte offset, byte size and token offset

Each task attempt writes its own file. The manifest is written last and lists only the attempts that
Spark committed to the index, so a lost executor leaves at most an orphaned file.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.errors import MartsError, MissingTableError, UsageError
from telemetry_marts.files import SharedPath
from telemetry_marts.frames import estimate_size_bytes
from telemetry_marts.llm.columns import select_id_and_text, deterministic_uniform
from telemetry_marts.llm.tokenizing import Vocabulary
from telemetry_marts.llm.workers import Batches, map_batches, slice_text_batches

INDEX_DDL = (
    "doc_id long, file string, offset long, size long, first_token long, n_tokens long"
)
DOCUMENTS_DDL = "doc_id long, start long, n_tokens long, ids binary"
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int64", "n_tokens": "int64", "ids": "binary"}
)

# Only documents up to this size are used to train the dictionary; longer ones gain little from it.
SHORT_TEXT_BYTES = 4096
INPUT_BYTES_PER_FILE = 256 * 2**20
MAX_FILES = 200_000
BUFFER_BYTES = 4 * 2**20


class CorruptStoreError(MartsError):
    """Raised when a token store's dictionary differs from the one used to compress its frames."""


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. Use :meth:`write` or :meth:`open` to get an instance.

    Attributes:
        file_starts: The global token offset at which each frame file starts, in file order.
    """

    spark: SparkSession
    folder: str
    id_type: str
    dictionary: bytes
    file_starts: dict[str, int]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        folder: str,
        files: int | None = None,
        sample_documents: int = 2000,
        dictionary_bytes: int = 64 * 1024,
        level: int = 3,
    ) -> TokenStore:
        """Tokenize all documents and write them to a new folder, in ascending ``doc_id`` order.

        Null ids sort first. Rows with duplicate ids are all stored, ordered by text hash. Null or
        empty text is stored as just the end id. Only ``doc_id`` and ``text`` are read, and an empty
        corpus produces an empty store.

        Args:
            folder: Output path. Must be accessible to both Spark and ``pyarrow.fs`` on every node.
            files: Maximum number of frame files. Defaults to an estimate based on the input size.
            sample_documents: Maximum number of documents used to train the dictionary. The sample
                affects only the compression ratio, never the stored content.
        """
        spark = documents.sparkSession
        root = SharedPath(spark, folder).absolute()
        if root.names():
            raise UsageError(f"{folder} is not empty; a token store needs a new folder")
        texts = select_id_and_text(documents)
        row_count = texts.count()
        id_type = "<u2" if vocabulary.largest_id() < 2**16 else "<u4"
        samples = _sample_serialized_ids(
            texts, row_count, sample_documents, vocabulary, id_type
        )
        dictionary = _train_dictionary(samples, dictionary_bytes, level)
        (root / "dictionary").write_bytes(dictionary)

        write_partition = partial(
            _write_frames, str(root), vocabulary, id_type, dictionary, level
        )
        sorted_df = _range_partition_by_id(
            texts, files or _estimate_file_count(texts, row_count)
        )
        map_batches(sorted_df, write_partition, INDEX_DDL).write.parquet(
            str(root / "index")
        )

        index_df = spark.read.schema(INDEX_DDL).parquet(str(root / "index"))
        manifest = {
            "id_type": id_type,
            "end_id": vocabulary.end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokens_by_file": dict(
                sorted(index_df.groupBy("file").sum("n_tokens").collect())
            ),
        }
        (root / "manifest.json").write_text(json.dumps(manifest, indent=1))
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open an existing store and verify its dictionary against the checksum in the manifest."""
        root = SharedPath(spark, folder).absolute()
        if not (root / "manifest.json").exists():
            raise MissingTableError(f"{folder} holds no finished token store")
        manifest = json.loads((root / "manifest.json").read_text())
        dictionary = (root / "dictionary").read_bytes()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise CorruptStoreError(
                f"The dictionary in {folder} does not have its recorded hash"
            )
        tokens_by_file = manifest["tokens_by_file"]
        file_starts = dict(
            zip(tokens_by_file, accumulate(tokens_by_file.values(), initial=0))
        )
        return cls(spark, str(root), manifest["id_type"], dictionary, file_starts)

    def index(self) -> DataFrame:
        """Return each document's frame location. ``first_token`` is relative to the start of its file."""
        return self.spark.read.schema(INDEX_DDL).parquet(f"{self.folder}/index")

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all documents, or only the frames for the given ``doc_ids``.

        Returns:
            ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
            little-endian unsigned 32-bit integers.
        """
        index_df = self.index()
        if doc_ids is not None:
            index_df = index_df.filter(F.col("doc_id").isin(list(doc_ids)))
        read_partition = partial(
            _read_frames, self.folder, self.id_type, self.dictionary, self.file_starts
        )
        return map_batches(index_df, read_partition, DOCUMENTS_DDL)


def _sample_serialized_ids(
    texts: DataFrame,
    row_count: int,
    max_samples: int,
    vocabulary: Vocabulary,
    id_type: str,
) -> list[bytes]:
    """Return the serialized token ids of up to ``max_samples`` short documents, sampled by hash."""

    def serialize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            arrays = [
                ids.astype(id_type).tobytes()
                for ids in vocabulary.encode(batch["text"])
            ]
            yield pa.record_batch({"ids": pa.array(arrays, pa.binary())})

    sample_key = deterministic_uniform("doc_id", "text")
    short_texts = texts.filter(F.octet_length("text").between(1, SHORT_TEXT_BYTES))
    sample_df = (
        short_texts.filter(sample_key * row_count < 4 * max_samples)
        .orderBy(sample_key)
        .limit(max_samples)
    )
    return [
        row.ids for row in map_batches(sample_df, serialize, "ids binary").collect()
    ]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary, falling back to a raw-content dictionary if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # The zero prefix prevents the content from being parsed as a trained dictionary's header.
        return bytes(8) + b"".join(samples)[:size]


def _estimate_file_count(texts: DataFrame, row_count: int) -> int:
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(estimate_size_bytes(texts) // INPUT_BYTES_PER_FILE, num_partitions),
        row_count + 1,
        MAX_FILES,
    )


def _range_partition_by_id(texts: DataFrame, files: int) -> DataFrame:
    """Range-partition and sort by id. Secondary keys let skewed ids or duplicate rows span partitions."""
    sort_keys = ["doc_id", "content", "origin"]
    keyed_df = texts.withColumns(
        {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    return (
        keyed_df.repartitionByRange(files, *sort_keys)
        .sortWithinPartitions(sort_keys)
        .select(texts.columns)
    )


def _write_frames(
    root: str,
    vocabulary: Vocabulary,
    id_type: str,
    dictionary: bytes,
    level: int,
    batches: Batches,
) -> Batches:
    """Write one partition to a single frame file and yield its index entries."""
    task = TaskContext.get()
    file = f"{task.partitionId():06d}-{task.taskAttemptId()}.zst"
    fs, frames_dir = _resolve_frames_dir(root)
    fs.create_dir(frames_dir)
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=zstd_dict, write_checksum=True
    )
    offset = first_token = 0
    with fs.open_output_stream(f"{frames_dir}/{file}", compression=None) as stream:
        for batch in slice_text_batches(batches):
            encoded = vocabulary.encode(batch["text"])
            frames = [
                compressor.compress(ids.astype(id_type).tobytes()) for ids in encoded
            ]
            stream.write(b"".join(frames))
            sizes = np.array([len(frame) for frame in frames])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file, len(frames)),
                    "offset": offset + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "first_token": first_token + encoded.offsets[:-1],
                    "n_tokens": encoded.lengths,
                }
            )
            offset += int(sizes.sum())
            first_token += len(encoded.values)


def _read_frames(
    root: str,
    id_type: str,
    dictionary: bytes,
    file_starts: dict[str, int],
    batches: Batches,
) -> Batches:
    fs, frames_dir = _resolve_frames_dir(root)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def decode_frame(entry: dict, frame: bytes) -> dict:
        ids = np.frombuffer(decompressor.decompress(frame), id_type)
        return {
            "doc_id": entry["doc_id"],
            "start": file_starts[entry["file"]] + entry["first_token"],
            "n_tokens": len(ids),
            "ids": ids.astype("<u4").tobytes(),
        }

    entries = (entry for batch in batches for entry in batch.to_pylist())
    for file, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{frames_dir}/{file}") as source:
            for group in _coalesce_reads(file_entries):
                size = sum(entry["size"] for entry in group)
                frames = pa.BufferReader(source.read_at(size, group[0]["offset"]))
                rows = [
                    decode_frame(entry, frames.read(entry["size"])) for entry in group
                ]
                yield pa.RecordBatch.from_pylist(rows, DOCUMENTS_SCHEMA)


def _coalesce_reads(entries: Iterator[dict]) -> Iterator[list[dict]]:
    """Group a file's contiguous index entries so that each group needs one read and bounded memory."""
    group, end, decoded_bytes = [], 0, 0
    for entry in entries:
        if group and (entry["offset"] != end or decoded_bytes > BUFFER_BYTES):
            yield group
            group, decoded_bytes = [], 0
        group.append(entry)
        end = entry["offset"] + entry["size"]
        decoded_bytes += max(4 * entry["n_tokens"], 1024)
    yield group


def _resolve_frames_dir(root: str) -> tuple[FileSystem, str]:
    """Resolve the frames directory for ``pyarrow.fs``, which needs ``s3`` instead of ``s3a`` or ``s3n``."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", f"{root}/frames"), safe=":/@")
    )
