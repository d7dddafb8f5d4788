"""Test the predefined queries' output columns, checksums, SQL equivalence and physical plans."""

import re
import struct
import zlib
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from telemetry_marts.expected import load_expected_sql
from telemetry_marts.frames import materialize
from telemetry_marts.llm import queries
from telemetry_marts.llm.tokenizing import Vocabulary
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import reference_token_ids


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        collect_sorted_rows(queries.read_table(spark, folder).select("doc_id", "text"))
    )


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_nearest_vectors_match_reference_sql(spark, sample_feeds):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_feeds}/embeddings.parquet").create("embeddings")
    expected = conn.sql(load_expected_sql(queries.nearest_vectors)).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, sample_feeds), expected)


def test_packed_piece_checksums_match_token_ids(spark, folder, texts):
    for row in queries.packed_pieces(spark, folder).collect():
        token_ids = [
            *reference_token_ids(
                Vocabulary.named(queries.BYTE_VOCABULARY), texts[row.doc_id]
            ),
            0,
        ]
        assert row.ids_crc32 == checksum(token_ids[row.start : row.start + row.length])


def test_stored_documents_have_expected_offsets_and_checksums(spark, folder, texts):
    vocabulary = Vocabulary.named(queries.WORD_VOCABULARY)
    encoded = [[*reference_token_ids(vocabulary, text), 1] for text in texts.values()]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = list(zip(texts, offsets, map(len, encoded), map(checksum, encoded)))
    assert collect_sorted_rows(queries.stored_token_ids(spark, folder)) == expected


def test_all_forty_shards_are_used(spark, folder, texts):
    rows = queries.shard_assignments(spark, folder).collect()
    assert {(row.shard, row.law, row.grown_shard) for row in rows} == {
        (shard, "bytes", None) for shard in range(40)
    }
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)


def test_histogram_and_mixture_counts_match_corpus_size(spark, folder, texts):
    assert queries.token_length_histogram(spark, folder).first().total_documents == len(
        texts
    )
    assert queries.source_mixture(spark, folder).count() == pytest.approx(
        len(texts), rel=0.25
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.shard_assignments, queries.secret_findings],
)
def test_native_query_plans_have_no_python_operators_or_cross_joins(
    spark, folder, query, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    materialize(query(spark, folder))
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
