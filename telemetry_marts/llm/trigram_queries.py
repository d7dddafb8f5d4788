"""Compile a regular expression to a Boolean trigram query that any matching text must satisfy.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII, so one index serves both case-sensitive and case-insensitive patterns. Unsupported syntax
adds no constraints, which slows the search but never causes a false negative.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of exact strings to enumerate for a subpattern and for a character class.
MAX_EXACT_STRINGS = 16
MAX_CHAR_CLASS_SIZE = 6

# Syntax that Java and Python parse differently: nested classes, class intersections, free-spacing mode.
JAVA_ONLY_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\(\?[a-zA-Z]*x|\\[v0]"
)


@dataclass(frozen=True)
class AllOf:
    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple[Query, ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())

# Result of analyzing a subpattern: the exact set of strings it matches, or else a trigram query.
_MatchInfo = frozenset[str] | Query
_EMPTY_MATCH = frozenset([""])


def build_trigram_query(pattern: str) -> Query:
    """Build a query that any matching text satisfies once lowercased. Falls back to :data:`MATCH_ALL`."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    constraints, exact_strings = [], _EMPTY_MATCH
    for info in map(_analyze_item, items):
        is_exact = isinstance(info, frozenset)
        if is_exact and len(exact_strings) * len(info) <= MAX_EXACT_STRINGS:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info
            )
        else:
            constraints += [exact_strings] if is_exact else [exact_strings, info]
            exact_strings = info if is_exact else _EMPTY_MATCH
    return (
        _all_of(map(_as_query, [*constraints, exact_strings]))
        if constraints
        else exact_strings
    )


def _analyze_item(item: tuple) -> _MatchInfo:
    match item:
        case syntax.LITERAL, _:
            return _analyze_char_class([item])
        case syntax.IN, members:
            return _analyze_char_class(members)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return _EMPTY_MATCH
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, subpattern):
            return _analyze_alternation([_EMPTY_MATCH, _analyze_sequence(subpattern)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, subpattern):
            prefix = _analyze_sequence([*subpattern] * min(min_count, 3))
            return prefix if min_count == max_count <= 3 else _as_query(prefix)
    return MATCH_ALL


def _analyze_char_class(members: list[tuple]) -> _MatchInfo:
    code_points = set()
    for member in members:
        match member:
            case syntax.LITERAL, code_point if code_point < 128:
                code_points.add(code_point)
            case syntax.RANGE, (first, last) if last < 128:
                code_points.update(range(first, last + 1))
            case _:
                return MATCH_ALL
    characters = frozenset(chr(code_point).lower() for code_point in code_points)
    return characters if len(characters) <= MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(known)
    )


def _all_of(parts: Iterable[Query]) -> Query:
    parts = tuple(part for part in dict.fromkeys(parts) if part != MATCH_ALL)
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else AnyOf(parts)
