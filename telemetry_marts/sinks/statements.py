"""Helpers for building SQL fragments that are safe to interpolate into a statement."""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

from telemetry_marts.errors import UsageError

IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def identifier(name: str) -> str:
    if not IDENTIFIER.fullmatch(name):
        raise UsageError(f"{name!r} is not a name of letters, digits and underscores")
    return name


def quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def empty_subquery(schema: StructType) -> str:
    """Return a subquery with the given schema and no rows."""
    return f"(SELECT inline(CAST(array() AS array<{schema.simpleString()}>)))"
