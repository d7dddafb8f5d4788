"""Helpers for building small test corpora. All texts, including the credential, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetry_marts.frames import materialize
from telemetry_marts.llm.tokenizing import Vocabulary

Document = tuple[int | None, str | None, str | None, str | None]

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
SYLLABLES = (
    "an",
    "be",
    "cor",
    "di",
    "el",
    "fu",
    "gé",
    "ho",
    "is",
    "ka",
    "lum",
    "no",
    "or",
    "ß",
)
WORD_POOL = [
    "".join(parts) for count in (1, 2, 3) for parts in product(SYLLABLES, repeat=count)
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "note",
        "group",
        "vector",
        "model",
        "statistics",
        "kept",
        "distance",
        "size",
    ),
    *(
        "n_words",
        "Shard",
        "slot",
        "cell",
        "count",
        "copy",
        "rate",
        "number",
        "place",
        "origin",
    ),
    *(
        "spans",
        "possible_rules",
        "unwanted",
        "unwanted_key",
        "node",
        "digest",
        "length",
        "ids",
    ),
    *(
        "_word",
        "_bits",
        "_slice",
        "_slices",
        "_key_hash",
        "first_slot",
        "member",
        "signature",
    ),
)


def random_text(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(WORD_POOL, k=num_words))


def make_documents(
    texts: Iterable[str | None], lang="en", source="web", first_id=0
) -> list[Document]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


EDGE_CASE_DOCUMENTS: list[Document] = [
    *make_documents(random_text(seed, 20 + 7 * seed) for seed in range(40)),
    (100, None, None, None),
    (101, "", "en", None),
    (102, " \t\n\x0b\x0c\r ", None, "web"),
    (103, "one", "en", "web"),
    (
        104,
        "😀 e\u0301 \u00a0x\u2003y \ufeff 字字字\x00 <|endoftext|> it's  \n\n ΟΔΟΣ",
        "xx",
        "web",
    ),
    (105, random_text("long", 60_000), "en", "books"),
    (106, "x" * 30_000, "en", "books"),
    (
        107,
        f'{random_text("leak", 60)} token = "0123456789abcdef0123" {random_text("on", 60)}',
        "en",
        "web",
    ),
    (None, random_text("no id", 50), "en", "web"),
    (None, random_text("no id either", 50), "en", "web"),
    (-7, random_text(3, 41), "en", "web"),
    (2**63 - 1, random_text("largest id", 30), "en", "web"),
    (108, random_text("one id", 30), "en", "web"),
    (108, random_text("two texts", 30), "de", "web"),
    *[(109, random_text("repeated row", 30), "en", "web")] * 3,
]


def make_corpus(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return materialize(spark.createDataFrame(table).repartition(partitions))


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def reference_token_ids(vocabulary: Vocabulary, text: str | None) -> list[int]:
    """Tokenize the full text in a single call, appending the end token if configured."""
    ids = _tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False).ids
    return ids if vocabulary.end_id is None else [*ids, vocabulary.end_id]


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
