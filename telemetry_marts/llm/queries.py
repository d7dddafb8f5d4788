"""Queries that run each operator with its production settings on a folder of Parquet tables.

The folder contains ``documents.parquet`` and, where needed, ``labels.parquet`` or
``embeddings.parquet``. Large outputs such as token ids are reported as checksums, so that two runs
can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_marts.llm.columns import text_or_empty
from telemetry_marts.llm.mixing import mix_sources, compute_sampling_rates
from telemetry_marts.llm.near_duplicates import assign_similarity_classes
from telemetry_marts.llm.packing import pack_documents, unpack_sequences
from telemetry_marts.llm.quality_ranking import classify_quality
from telemetry_marts.llm.quality_rules import evaluate_quality
from telemetry_marts.llm.secret_scan import BASE_RULES, find_secrets
from telemetry_marts.llm.sharding import assign_shards
from telemetry_marts.llm.text_statistics import with_text_statistics
from telemetry_marts.llm.token_counts import compute_length_histogram
from telemetry_marts.llm.token_store import TokenStore
from telemetry_marts.llm.tokenizing import Vocabulary
from telemetry_marts.llm.vector_search import quantize, top_inner_products
from telemetry_marts.session import scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_vocabulary() -> Vocabulary:
    """Load the vocabulary for packed sequences, with id 0 as the end-of-document token."""
    return Vocabulary.named(BYTE_VOCABULARY, end_id=0)


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with quantiles and retention if truncated at each length."""
    return compute_length_histogram(
        read_table(spark, folder), Vocabulary.named(BYTE_VOCABULARY)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    documents = read_table(spark, folder).select("doc_id", "lang", "source", "text")
    evaluated = evaluate_quality(with_text_statistics(documents).drop("text"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    pieces = unpack_sequences(
        pack_documents(read_table(spark, folder), load_training_vocabulary())
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to a new store of compressed token ids and read them back."""
    vocabulary = Vocabulary.named(WORD_VOCABULARY, end_id=1)
    store = TokenStore.write(
        read_table(spark, folder), vocabulary, scratch_path(spark, "tokens")
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    documents = read_table(spark, folder)
    return mix_sources(documents, compute_sampling_rates(documents))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class and link count (five-word shingles, Jaccard threshold 0.8)."""
    return assign_similarity_classes(read_table(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by integer inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, co-locating identical texts.

    The ``law`` column records that shards are balanced by bytes. Adding a shard would move every
    boundary, so ``grown_shard`` is null, unlike with key-based sharding.
    """
    return assign_shards(read_table(spark, folder), shards=40).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score, holding out a quarter of the labels for testing."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    labels = read_table(spark, folder, "labels").filter(~is_held_out)
    training_labels = labels.selectExpr("doc_id", "quality AS label")
    scored = classify_quality(read_table(spark, folder), training_labels, pass_mark=0.7)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash for base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
