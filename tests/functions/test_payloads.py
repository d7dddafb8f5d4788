"""Payload parsing must be exactly as strict as Python's JSON parser."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetry_marts.functions.payloads import (
    is_json_object,
    extract_json_properties,
    with_json_record,
)

# Synthetic test data: valid payloads and their malformed variants.
VALID_JSON = [
    '{"a":"x","b":2}',
    '{"b":{"a":"inner"},"a":"it\'s }"}',
    '{\n "a": "\\u00e9\\n\\"",\n "b": [1, {}]\n}',
    '{"_marker":{},"a":"x"}',
]
MALFORMED_JSON = [
    *(text[:length] for text in VALID_JSON for length in range(len(text))),
    *(
        text + tail
        for text in VALID_JSON
        for tail in ("}", "]", " x", ',"c":1', "," + text, text)
    ),
    *(
        "{'a':'x'}",
        '{"a":"x\ty"}',
        '{"b":"\\q","a":"x"}',
        '{"a":"x",}',
        '{"b":01,"a":"x"}',
    ),
    *('{"b":NaN,"a":"x"}', '{a:"x"}', '[{"a":"x"}]', '"{}"', "null", "5", None),
    *(
        '{"run_id":1}],"next":[',
        '{"run_id":2}],"items":[{"run_id":3}',
        '{},{"_marker":true}]',
    ),
]
EDGE_CASE_JSON = [
    "{}",
    ' {"a":"padded"}\n',
    '{"A":"x"}',
    '{"a":null}',
    '{"a":7}',
    '{"a":"x","a":"y"}',
]
TEXTS = [
    *VALID_JSON,
    *MALFORMED_JSON,
    *EDGE_CASE_JSON,
    json.dumps({"b": "long " * 100_000, "a": "at the end"}),
]


def parse_strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def reference_property_a(text):
    value = (parse_strict_object(text) or {}).get("a")
    return None if value is None else str(value)


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(text,) for text in TEXTS], "text string")


def test_is_json_object_accepts_only_a_single_valid_object(texts):
    for text, is_object in texts.select("text", is_json_object("text")).collect():
        assert is_object == (parse_strict_object(text) is not None), text


def test_extracts_only_top_level_properties_of_valid_objects(texts):
    for text, value in texts.select(
        "text", extract_json_properties("text", "a")
    ).collect():
        assert value == reference_property_a(text), text


def test_parses_records_only_from_valid_objects(texts):
    parsed = with_json_record(texts, "text", StructType.fromDDL("a string"), "record")
    for text, record in parsed.collect():
        assert record == (
            None if parse_strict_object(text) is None else (reference_property_a(text),)
        ), text


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = ['"5"', "5.0", "true", "[5]", '{"n":5}', str(2**63), '""']
    bodies = [
        (f'{{"n":{value},"inner":{{"n":{value},"after":1}},"after":2}}',)
        for value in values
    ]
    schema = StructType.fromDDL(
        "n bigint, inner struct<n: bigint, after: bigint>, after bigint"
    )
    parsed = with_json_record(
        spark.createDataFrame(bodies, ["body"]), "body", schema, "record"
    )
    assert parsed.select(F.col("record.*")).collect() == [(None, (None, 1), 2)] * len(
        values
    )
