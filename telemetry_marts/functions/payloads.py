"""Strict parsing of JSON payloads that may be truncated, have wrong types or not be JSON at all.

A payload is valid only if the entire string is a single JSON object. Spark's fastest JSON functions
are more lenient in three ways: they accept single quotes, accept unescaped control characters and
ignore trailing content after the first value. They are used only where this cannot affect results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Matches strings with no single quotes or control characters and one closing brace, at the end.
_SIMPLE_OBJECT_PATTERN = r"\A[^'}\x00-\x1f]*+\}\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(json_col: str) -> Column:
    """Check whether the column holds exactly one complete JSON object. Never returns null."""
    is_parseable = F.json_object_keys(json_col).isNotNull()
    return F.when(
        F.col(json_col).rlike(_SIMPLE_OBJECT_PATTERN), is_parseable
    ).otherwise(_is_single_json_object(json_col))


def extract_json_properties(json_col: str, *property_names: str) -> Column:
    """Extract top-level properties as strings: null if missing, null or the JSON is malformed.

    The result is a generator expression, which blocks predicate pushdown, so each payload is parsed
    once regardless of how many properties are filtered on.
    """
    is_safe_to_parse = F.col(json_col).rlike(
        _SIMPLE_OBJECT_PATTERN
    ) | _is_single_json_object(json_col)
    return F.json_tuple(F.when(is_safe_to_parse, F.col(json_col)), *property_names)


def with_json_record(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add the payload as a struct of ``schema``, null unless it is one complete JSON object.

    Missing fields are null, as are numeric, boolean and struct fields with a mismatched JSON type.
    """
    record = F.when(
        is_json_object(json_col), F.from_json(json_col, schema, _STRICT_JSON_OPTIONS)
    )
    # The generator blocks predicate pushdown, so filters on the fields do not re-parse the JSON.
    return df.withColumn(output_col, F.explode(F.array(record)))


def variant_as_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def _is_single_json_object(json_col: str) -> Column:
    """Check for a single JSON object by parsing the payload as ``[payload, sentinel]``.

    The sentinel is the second element only if the payload is exactly one value. It holds the
    payload's hash, so a payload that closes the array early cannot forge it.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(',{"_marker":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(wrapped, "array<struct<_marker: string>>", _STRICT_JSON_OPTIONS)
    is_sentinel = F.transform(
        items, lambda x: F.when(x.isNotNull(), x["_marker"].eqNullSafe(sentinel))
    )
    return is_sentinel.eqNullSafe(F.lit([False, True]))
