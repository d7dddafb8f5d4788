"""Test the trigram-indexed secret scan against a brute-force regex scan.

All credentials in this module are fake.
"""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetry_marts.llm.queries import secret_findings
from telemetry_marts.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from telemetry_marts.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_trigram_query,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_documents,
)

HEX = "0123456789abcdef"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "API_KEY",
        "apikey",
        "ſecret",
        "to\u212aen",
        "passwd",
        "secret",
    ),
    *(
        "=",
        ":",
        ' = "',
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "x" * 11,
        "y",
        HEX,
        HEX[1:],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:17],
    ),
    *("ghp_" + "z" * 36, "xoxb-" + "0-" * 10, "eyJmadeupmadeup." * 3),
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
)
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 40)) for seed in range(600)
]


def reference_spans(text):
    matches = (
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        (r"AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        (
            r"\b(?:cat|dog)s?\d+end",
            AllOf((build_trigram_query("cat|cats|dog|dogs"), "end")),
        ),
        (r"a[bc]d", AnyOf(("abd", "acd"))),
        (r"(ab){2,}", AllOf(("aba", "bab"))),
        (r"[0-9a-f]{16,}", MATCH_ALL),
        (r"key|\d+", MATCH_ALL),
        (r"(?:word)*", MATCH_ALL),
        (r"\p{Lu}key", MATCH_ALL),
        (r"[a-z&&[^b]]key", MATCH_ALL),
    ],
)
def test_builds_expected_trigram_query(pattern, query):
    assert build_trigram_query(pattern) == query


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        r"x(ab|c+d)?e{2,5}(fg){4}h",
        r"[ab]{3}[c-f]{3}g?h",
    ],
)
@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(build_trigram_query(pattern), text.lower())


@pytest.mark.parametrize("full_index", [False, True])
def test_indexed_scan_matches_brute_force(spark, large_cluster, full_index):
    documents_df = make_corpus(
        spark,
        [*make_documents([*FUZZ_TEXTS, f"😀{HEX} " * 20_000]), *EDGE_CASE_DOCUMENTS],
    )
    postings_df = build_trigram_index(documents_df) if full_index else None
    rows = find_secrets(documents_df, postings=postings_df).collect()
    assert len(rows) == len(FUZZ_TEXTS) + 1 + len(EDGE_CASE_DOCUMENTS)
    assert all(row.spans == reference_spans(row.text) for row in rows)
    assert {span.kind for row in rows for span in row.spans} == {
        rule.kind for rule in RULES
    }


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark, empty_corpus):
    documents_df = make_corpus(spark, make_documents([f"{FAKE_ACCESS_KEY} {HEX}"]))
    unindexed_df = find_secrets(
        documents_df, postings=build_trigram_index(empty_corpus)
    )
    assert unindexed_df.first().spans == [("hex", 23, 39)]
    assert find_secrets(documents_df, [SecretRule("digits", r"\d+")]).first().spans == [
        ("digits", 23, 33)
    ]


def test_findings_are_counted_and_hashed(spark, tmp_path):
    # In the second text, a match below the minimum length consumes the keyword of a valid match.
    texts = [f"é token: {HEX} ghp_{'z' * 36}", f"token=secret = {'z' * 12}", None]
    make_corpus(spark, make_documents(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:25,hex:9:25"
    empty_digest = hashlib.sha256().hexdigest()
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path))) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},github:26:66",
        ),
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, ""),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f"\ufeff😀 token={HEX}+{FAKE_ACCESS_KEY}.x \ufeff{HEX}\ufeff",
        HEX,
        "clean",
        None,
    ]
    documents_df = make_corpus(spark, make_documents(texts)).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    assert collect_sorted_rows(
        redact_secrets(documents_df, mark="#").select("doc_id", "text", "n_chars")
    ) == [
        (0, "\ufeff😀 # \ufeff#\ufeff", 8),
        (1, "#", 1),
        (2, "clean", -1),
        (3, None, -1),
    ]


def test_preserves_extra_columns_on_edge_case_rows(odd_corpus):
    extra_values = ("mine",) * len(CONFLICTING_COLUMNS)
    expected = [
        (
            doc_id,
            text and text.replace(f'token = "{HEX}0123', "[REDACTED]"),
            *rest,
            *extra_values,
        )
        for doc_id, text, *rest in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_rows(redact_secrets(odd_corpus)) == sort_rows(expected)
    assert collect_sorted_rows(
        find_secrets(odd_corpus).filter("size(spans) > 0").select("doc_id")
    ) == [(107,)]


def test_empty_corpus_returns_no_secrets(empty_corpus):
    assert find_secrets(empty_corpus).isEmpty()
