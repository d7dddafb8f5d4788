"""Tests for SQL statement and error message normalization. All inputs are synthetic."""

from telemetry_marts.functions.text import (
    error_signature,
    query_shape,
    table_written,
    tables_read,
    user_name,
)


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


def test_query_shape(spark):
    shapes = {
        "SELECT  a\n\tFROM t ": "select a from t",
        "where n = 'it''s' or m = ''": "where n = ? or m = ?",
        "where n = 'never closed 5": "where n = 'never closed ?",
        "where n = 'a'' and 5": "where n = ?' and ?",
        "x1, 2x, _3, 4.50 + 5.": "x1, 2x, _3, ? + ?.",
        "1.5x, v2.7": "?.5x, v2.?",
        "in (1, 2 ,3,\n'a') and (4)": "in (?) and (?)",
        "É5 -- Note 6": "É? -- note ?",
    }
    assert apply_to_texts(spark, query_shape, shapes) == shapes


def test_query_shape_does_not_truncate_large_statements(spark):
    text = f"in ({', '.join(map(str, range(50_000)))}) and a = '{'x' + chr(39) * 2_000}' Tail"
    assert apply_to_texts(spark, query_shape, [text])[text] == "in (?) and a = ? tail"


def test_error_signature(spark):
    signatures = {
        None: "",
        " GRÖSSE  12.5\tof 'a1' and 'b \r\n at frame 3": "grösse #.# of ? and 'b",
        "\nonly a trace": "",
        "'a''b'": "??",
    }
    assert apply_to_texts(spark, error_signature, signatures) == signatures


def test_tables_read_matches_whole_keywords_only(spark):
    tables = {
        "from a.b.c join\n\ta.b.c using d.e.f.g": ["a.b.c", "d.e.f"],
        "valid_from a.b.c, from a.b, from(a.b.c)": [],
        "'from x.y.z' -- join p.q.r": ["x.y.z", "p.q.r"],
    }
    assert apply_to_texts(spark, tables_read, tables) == tables


def test_table_written_returns_first_fully_qualified_name_after_into(spark):
    tables = {"into a.b then into c.d.e then into f.g.h": "c.d.e", "pinto a.b.c": ""}
    assert apply_to_texts(spark, table_written, tables) == tables


def test_user_name(spark):
    names = {" Ann@Corp.example ": "ann@corp.example", "  ": None, None: None}
    assert apply_to_texts(spark, user_name, names) == names
