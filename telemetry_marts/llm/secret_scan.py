"""Detect and redact credentials using a trigram inverted index.

Each rule's pattern is compiled to a Boolean trigram query. Evaluating the query against the postings
yields the rule's candidate documents, and the regex runs only on those. A rule with no required
trigrams falls back to a full scan. Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_marts.errors import UsageError
from telemetry_marts.frames import unique_column_name
from telemetry_marts.llm.columns import document_key, let, running, text_or_empty
from telemetry_marts.llm.lookups import left_join_lookup
from telemetry_marts.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose ``group`` is shorter than
    ``min_length`` characters is discarded, but the search still resumes after that match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build an inverted index of the lowercased text: one row per ``trigram`` and document ``key``.

    Args:
        trigrams: Index only these trigrams. The full index is several times the size of the corpus,
            and pays off when it is saved, sorted by trigram, and reused across many rule sets.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams is None:
            return F.array_distinct(
                F.regexp_extract_all(text, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
            )
        return F.filter(F.lit(sorted(trigrams)), lambda trigram: text.contains(trigram))

    doc_trigrams = let(F.lower(text_or_empty()), extract_trigrams)
    trigrams_df = documents.select(
        document_key().alias("key"), doc_trigrams.alias("trigrams")
    )
    # A plain explode would make Spark recompute the trigrams to check that the array is non-empty.
    return trigrams_df.select(
        F.explode_outer("trigrams").alias("trigram"), "key"
    ).dropna()


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each rule's full matches.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start,
    then by rule order, and spans from different rules may overlap. Null or empty text has no spans.
    All rows are preserved, including duplicates and null ids; an empty corpus returns no rows.

    Args:
        postings: A saved :func:`build_trigram_index` result for these documents that covers the
            rules' trigrams. By default, an index of just those trigrams is built.
    """
    return _with_spans(documents, rules, postings, "spans")


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of overlapping secret spans with ``mark``, preserving all rows and columns.

    Null text and text without secrets are left unchanged. If an ``n_chars`` column exists, it is
    recomputed for the redacted rows.
    """
    spans_col = unique_column_name(documents, "spans")
    has_secrets = F.size(spans_col) > 0
    result_df = _with_spans(documents, rules, None, spans_col)
    updates = {"text": _redact_spans(F.col("text"), F.col(spans_col), mark)}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.length("text")
    for column, value in updates.items():
        result_df = result_df.withColumn(
            column, F.when(has_secrets, value).otherwise(F.col(column))
        )
    return result_df.drop(spans_col)


def _with_spans(
    documents: DataFrame,
    rules: Sequence[SecretRule],
    postings: DataFrame | None,
    output_col: str,
) -> DataFrame:
    if not rules:
        raise UsageError("A scan needs at least one rule")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rule_ids_col = unique_column_name(documents, "possible_rules")
    if queries:
        candidates_df = _find_candidates(documents, postings, queries)
        documents = left_join_lookup(
            documents, document_key(), candidates_df, rule_ids_col
        )

    def find_rule_spans(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains(rule_ids_col, rule_id)
            if rule_id in queries
            else F.lit(True)
        )
        return F.when(is_candidate, _matches(text_or_empty(), rule, rule_id)).otherwise(
            F.array()
        )

    def format_span(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    spans = F.sort_array(
        F.concat(*(find_rule_spans(*indexed_rule) for indexed_rule in enumerate(rules)))
    )
    return documents.withColumn(output_col, F.transform(spans, format_span)).drop(
        rule_ids_col
    )


def _find_candidates(
    documents: DataFrame, postings: DataFrame | None, queries: Mapping[int, Query]
) -> DataFrame:
    """Return the ``key`` of each document that matches a query, with the matching rule ids in ``note``."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    if postings is None:
        postings = build_trigram_index(documents, query_trigrams)

    def matches_query(query: Query) -> Column:
        if isinstance(query, str):
            return F.bool_or(F.col("trigram") == query)
        bool_op = operator.and_ if isinstance(query, AllOf) else operator.or_
        return reduce(bool_op, map(matches_query, query.parts))

    rule_ids = F.array_compact(
        F.array(*(F.when(matches_query(query), i) for i, query in queries.items()))
    )
    query_postings = postings.filter(F.col("trigram").isin(query_trigrams))
    return (
        query_postings.groupBy("key")
        .agg(rule_ids.alias("note"))
        .filter("size(note) > 0")
    )


def _matches(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's spans, deriving offsets from the cumulative sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = let(
            strides.cast("array<long>"), lambda lengths: running(lengths, operator.add)
        )
        spans = F.zip_with(matches, ends, build_span)
        groups = F.regexp_extract_all(text, pattern, rule.group)
        valid_spans = F.zip_with(
            spans, groups, lambda x, g: F.when(F.length(g) >= rule.min_length, x)
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans)).otherwise(
            F.array()
        )

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(rule_id).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Replace one or more spans with ``mark``. UTF-32 allows slicing without scanning from the start."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text itself.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            redacted = F.concat(slice_text(prev_end, span["start"]), F.lit(mark))
            return F.when(span["start"] >= prev_end, redacted)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, redact_span), suffix)

    running_max_ends = running(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(running_max_ends, lambda x: redact(utf32, x)),
    )
