"""Tests for catalog tables and views in the bronze, silver and gold layers."""

import pandas
import pytest

from telemetry_marts import Marts, MartsError, MissingTableError
from tests.comparing import collect_sorted_rows


def test_write_overwrites_rows_and_allows_schema_change(spark, marts):
    marts.write("gold", "figures", spark.range(3))
    assert marts.write("gold", "figures", spark.range(5, 7)).row_count == 2
    assert collect_sorted_rows(spark.table(marts.full_name("gold", "figures"))) == [
        (5,),
        (6,),
    ]

    marts.write("gold", "figures", pandas.DataFrame({"name": ["a"], "share": [0.5]}))
    assert collect_sorted_rows(marts.read("gold", "figures")) == [("a", 0.5)]


@pytest.mark.parametrize(
    ("keep", "status", "left"), [(True, "skipped", 3), (False, "written", 0)]
)
def test_empty_write_respects_keep_if_empty(spark, marts, keep, status, left):
    marts.write("bronze", "extract", spark.range(3))
    assert (
        marts.write("bronze", "extract", spark.range(0), keep_if_empty=keep).status
        == status
    )
    assert marts.read("bronze", "extract").count() == left


def test_initial_empty_write_creates_table(spark, marts):
    marts.write("bronze", "extract", spark.range(0), keep_if_empty=True)
    assert marts.read("bronze", "extract").dtypes == [("id", "bigint")]


def test_empty_pandas_dataframe_is_skipped(marts):
    assert marts.write("bronze", "extract", pandas.DataFrame()).status == "skipped"
    with pytest.raises(MissingTableError, match="refresh the bronze layer first"):
        marts.read("bronze", "extract")


def test_tables_and_views_are_restored_from_root_path(spark, marts):
    marts.write("silver", "numbers", spark.range(2))
    marts.publish_view(
        "silver", "total", "SELECT sum(id) AS total FROM {layer}.numbers"
    )
    marts.write("silver", "numbers", spark.range(4))

    reopened = Marts(
        spark, str(marts.root), f"{marts.namespace}_again", "spark_catalog"
    )
    assert collect_sorted_rows(marts.read("silver", "total")) == [(6,)]
    assert collect_sorted_rows(reopened.read("silver", "total")) == [(6,)]

    reopened.write("silver", "numbers", spark.range(5))
    refreshed = Marts(spark, str(marts.root), marts.namespace)
    assert collect_sorted_rows(refreshed.read("silver", "total")) == [(10,)]


def test_table_not_owned_by_marts_is_not_overwritten(spark, marts):
    name = marts.full_name("gold", "theirs")
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(MartsError, match="belongs to someone else"):
        marts.write("gold", "theirs", spark.range(5))
    assert spark.table(name).count() == 2


@pytest.mark.parametrize("name", ["a b", "../up", "x; DROP TABLE y", ""])
def test_rejects_invalid_identifiers(spark, marts, name):
    with pytest.raises(MartsError, match="letters, digits and underscores"):
        marts.write("gold", name, spark.range(1))
    with pytest.raises(MartsError, match="letters, digits and underscores"):
        Marts(spark, str(marts.root), name)


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    marts = Marts(spark, str(tmp_path / "the team's marts"), "awkward_root")
    for row_count in (1, 2):
        marts.write("gold", "figures", spark.range(row_count))
        assert marts.read("gold", "figures").count() == row_count
