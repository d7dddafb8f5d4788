"""Test the token store for lossless round trips, document ordering and random access."""

import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext

from telemetry_marts import MissingTableError, UsageError
from telemetry_marts.llm.queries import WORD_VOCABULARY
from telemetry_marts.llm.token_store import CorruptStoreError, TokenStore
from telemetry_marts.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
    reference_token_ids,
    random_text,
)

SHORT_TEXTS = [random_text(seed, 40) for seed in range(600)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.named(WORD_VOCABULARY, end_id=1)


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("stores") / "short texts"
    TokenStore.write(
        make_corpus(spark, make_documents(SHORT_TEXTS)), vocabulary, str(path), files=3
    )
    return path


def get_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_documents_round_trip_in_doc_id_order(odd_corpus, tmp_path, end_id):
    vocabulary = Vocabulary.named(WORD_VOCABULARY, end_id)
    store = TokenStore.write(odd_corpus, vocabulary, str(tmp_path))
    rows = store.read().orderBy("start").collect()

    assert Counter((row.doc_id, get_token_ids(row)) for row in rows) == Counter(
        (doc_id, tuple(reference_token_ids(vocabulary, text)))
        for doc_id, text, _, _ in EDGE_CASE_DOCUMENTS
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_reads_individual_documents_via_index(spark, vocabulary, folder):
    rows = (
        TokenStore.open(spark, str(folder))
        .read([599, 17, 18, 5000])
        .orderBy("start")
        .collect()
    )
    lengths = [len(reference_token_ids(vocabulary, text)) for text in SHORT_TEXTS]
    assert [(row.doc_id, row.start, list(get_token_ids(row))) for row in rows] == [
        (n, sum(lengths[:n]), reference_token_ids(vocabulary, SHORT_TEXTS[n]))
        for n in (17, 18, 599)
    ]


def test_files_are_valid_zstandard_and_dictionary_improves_compression(
    vocabulary, folder
):
    filenames = json.loads((folder / "manifest.json").read_text())["tokens_by_file"]
    frames = b"".join(
        (folder / "frames" / filename).read_bytes() for filename in filenames
    )
    dictionary = zstandard.ZstdCompressionDict((folder / "dictionary").read_bytes())
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        frames, read_across_frames=True
    )

    arrays = [
        np.array(reference_token_ids(vocabulary, text), "<u2").tobytes()
        for text in SHORT_TEXTS
    ]
    assert reader.readall() == b"".join(arrays)
    assert dictionary.dict_id() != 0
    assert len(frames) < 0.8 * sum(len(zstandard.compress(array)) for array in arrays)


def test_ignores_partial_output_from_failed_task_attempt(spark, vocabulary, tmp_path):
    class FailOnceVocabulary(Vocabulary):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and "last" in texts.to_pylist():
                raise ConnectionError("task lost")
            return super().encode(texts)

    documents_df = make_corpus(spark, make_documents([*["first"] * 2000, "last"]))
    store = TokenStore.write(
        documents_df, FailOnceVocabulary(vocabulary.path, 1), str(tmp_path), files=1
    )
    assert len(list(tmp_path.glob("frames/*"))) == 2 and len(store.file_starts) == 1
    assert sorted(row.start for row in store.read().collect()) == list(
        range(0, 4002, 2)
    )


def test_empty_store_is_readable_and_rejects_overwrite(
    spark, empty_corpus, vocabulary, tmp_path
):
    with pytest.raises(MissingTableError):
        TokenStore.open(spark, str(tmp_path))
    assert TokenStore.write(empty_corpus, vocabulary, str(tmp_path)).read().isEmpty()
    with pytest.raises(UsageError, match="new folder"):
        TokenStore.write(empty_corpus, vocabulary, str(tmp_path))


def test_rejects_mismatched_dictionary(spark, folder, tmp_path):
    (tmp_path / "manifest.json").write_text((folder / "manifest.json").read_text())
    (tmp_path / "dictionary").write_bytes(b"made up for the test")
    with pytest.raises(CorruptStoreError):
        TokenStore.open(spark, str(tmp_path))
