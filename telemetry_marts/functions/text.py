"""Normalization of SQL statements, error messages and user names.

Repeated regex groups use possessive quantifiers, which Java matches iteratively rather than
recursively, so long inputs cannot overflow the stack. Where possible, a pattern consumes its first
character before the lookbehind, which halves the time spent scanning non-matching text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetry_marts.functions.values import ColumnOrName

_STRING_LITERAL_PATTERN = r"'[^']*+'"
_NUMBER_PATTERN = r"\d(?<!\w\d)\d*+(?:\.\d++)?(?!\w)"
_COLLAPSIBLE_WHITESPACE_PATTERN = r"\s(?:\s++|(?<! ))"
_PLACEHOLDER_LIST_PATTERN = r"\?(?: ?, ?\?)++"
_TABLE_NAME_PATTERN = r"[a-z0-9_]++\.[a-z0-9_]++\.[a-z0-9_]++"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, _COLLAPSIBLE_WHITESPACE_PATTERN, " "))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, using Spark's much faster ``lower`` for pure ASCII text."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def user_name(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def query_shape(query_text: str) -> Column:
    """Fingerprint a query by normalizing literals, case and whitespace: ``... where id in (?)``."""
    fingerprint = F.regexp_replace(
        lower_ascii(F.col(query_text)),
        f"{_STRING_LITERAL_PATTERN}(?:{_STRING_LITERAL_PATTERN})*+",
        "?",
    )
    fingerprint = normalize_whitespace(
        F.regexp_replace(fingerprint, _NUMBER_PATTERN, "?")
    )
    return F.regexp_replace(fingerprint, _PLACEHOLDER_LIST_PATTERN, "?")


def error_signature(message: ColumnOrName) -> Column:
    """Normalize an error's first line (no stack trace), masking quoted values (?) and numbers (#)."""
    first_line = F.lower(F.substring_index(F.coalesce(message, F.lit("")), "\n", 1))
    return normalize_whitespace(
        F.regexp_replace(
            F.regexp_replace(first_line, _STRING_LITERAL_PATTERN, "?"), r"\d+", "#"
        )
    )


def tables_read(lowered_text: ColumnOrName) -> Column:
    """Extract the distinct three-part table names after FROM, JOIN or USING in lowercased SQL."""
    pattern = F.lit(_table_reference_pattern("from|join|using"))
    return F.array_distinct(F.regexp_extract_all(lowered_text, pattern, 1))


def table_written(lowered_text: ColumnOrName) -> Column:
    """Extract the first three-part table name after INTO in lowercased SQL, or '' if none."""
    return F.regexp_extract(lowered_text, _table_reference_pattern("into"), 1)


def inventory_table_name() -> Column:
    """Build an inventory row's qualified table name in the format used by :func:`tables_read`."""
    return F.lower(F.concat_ws(".", "catalog_name", "schema_name", "table_name"))


def _table_reference_pattern(keywords: str) -> str:
    return rf"(?<!\w)(?:{keywords})\s++({_TABLE_NAME_PATTERN})"
