"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_corpus(spark):
    """Build a corpus with nulls, empty and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def empty_corpus(spark):
    return make_corpus(spark, [])
