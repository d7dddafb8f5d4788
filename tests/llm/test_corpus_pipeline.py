"""Tests that each stage's changes propagate to the packed sequences. The credential is fake."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemetry_marts.frames import materialize
from telemetry_marts.llm.packing import unpack_sequences
from telemetry_marts.llm.queries import load_training_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_corpus,
    make_documents,
    reference_token_ids,
    random_text,
)

CLEAN_TEXTS = [random_text(seed, 150) for seed in range(60)]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} and a little more",
    random_text("junk", 150).replace(" ", "$$$ "),
    "too short",
    f"{random_text('leak', 150)} password = correct-horse-battery",
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    docs = make_corpus(spark, make_documents(CLEAN_TEXTS + INJECTED_TEXTS))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs.append(docs)
    filtered, deduplicated, redacted, mixed = (
        collect_sorted_rows(df["doc_id", "text"]) for df in outputs[:4]
    )

    assert [doc_id for doc_id, _ in filtered] == [*range(62), 64]
    assert [doc_id for doc_id, _ in deduplicated] == [*range(60), 64]
    assert redacted == [
        *enumerate(CLEAN_TEXTS),
        (64, f"{random_text('leak', 150)} [REDACTED]"),
    ]
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    pieces = unpack_sequences(docs).collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in pieces
    ) == Counter(
        (doc_id, *reference_token_ids(load_training_vocabulary(), text))
        for doc_id, text in mixed
    )


@pytest.mark.parametrize("documents", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_corpora(
    request, spark, tmp_path, documents
):
    request.getfixturevalue(documents).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(sequences) == (documents == "odd_corpus")
    assert all(
        row.n_tokens <= 2048 and not {3, 100, 101} & set(row.doc_ids)
        for row in sequences
    )
