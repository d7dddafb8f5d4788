"""Test that encoding with cached chunks yields the same token IDs as encoding the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from telemetry_marts import UsageError
from telemetry_marts.llm import tokenizing
from telemetry_marts.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from telemetry_marts.llm.tokenizing import Vocabulary
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, reference_token_ids, random_text

EDGE_CASE_FRAGMENTS = [
    *"ab Σς1.'\n\t\r\x00\x1c\x85\xa0\u0301\u2003\u3000é字😀",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.text(max_size=30) | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


def assert_matches_reference_encoding(vocabulary, texts):
    encoded = vocabulary.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(vocabulary, text) for text in texts
    ]


@pytest.mark.parametrize("file", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=6), end_id=st.none() | st.just(1))
def test_encoding_matches_reference_tokenizer(file, texts, end_id):
    assert_matches_reference_encoding(Vocabulary.named(file, end_id), texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    for texts in (
        [random_text(1, 500)],
        [text or "" for _, text, _, _ in EDGE_CASE_DOCUMENTS],
        [random_text(1, 9)],
    ):
        assert_matches_reference_encoding(Vocabulary.named(BYTE_VOCABULARY), texts)


def test_skips_chunking_when_tokenizer_merges_across_spaces(tmp_path):
    token_to_id = {
        token: token_id for token_id, token in enumerate(["f", " ", "o", "f ", "f o"])
    }
    Tokenizer(models.BPE(token_to_id, [("f", " "), ("f ", "o")])).save(
        str(tmp_path / "made-up.json")
    )
    assert_matches_reference_encoding(
        Vocabulary(str(tmp_path / "made-up.json")), ["of of of", "f o"]
    )


def test_unset_tokenizer_dir_raises_usage_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(UsageError, match="TOKENIZER_DIR"):
        Vocabulary.named(BYTE_VOCABULARY)
