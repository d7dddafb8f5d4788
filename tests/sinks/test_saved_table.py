"""Tests for atomic commits and idempotent batch writes in SavedTable."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from telemetry_marts import MissingTableError, frames
from telemetry_marts.functions.values import sum_columns
from telemetry_marts.operators import bloom
from telemetry_marts.sinks import journal, saved_table
from telemetry_marts.sinks.merging import append_new_rows, merge
from telemetry_marts.sinks.saved_table import Batch, SavedTable, find_unused_folders
from telemetry_marts.sinks.tally import PartialAggregateTable
from tests.comparing import collect_sorted_rows
from tests.effort import measured
from tests.sessions import session_conf

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "day date, key string, n bigint"
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: SavedTable(spark, str(tmp_path / "table"), "day")


@pytest.fixture
def table(open_table, rows):
    table = open_table()
    table.replace(rows((None, "a", 1), (FIRST, "a", 2), (SECOND, "a", 3)))
    return table


def add_up(counts):
    return counts.groupBy("day", "key").agg(*sum_columns("n"))


def test_reading_missing_table_raises(open_table):
    with pytest.raises(MissingTableError):
        open_table().read()


def test_failed_write_leaves_table_and_applied_batches_unchanged(table, open_table):
    original_rows = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "n", F.expr("if(n < 3, n, raise_error('disk full'))")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, batch=Batch("load"))
    assert collect_sorted_rows(open_table().read()) == original_rows
    assert not open_table().has_applied(Batch("load"))


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("task lost")

    table = SavedTable(spark, str(tmp_path / "numbers"))
    numbers_df = spark.range(90_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert table.append(numbers_df) == 90_000
    assert collect_sorted_rows(
        table.read().agg(F.count("*"), F.count_distinct("id"))
    ) == [(90_000, 90_000)]


def test_merge_is_idempotent_and_does_not_rewrite_other_partitions(
    table, open_table, rows
):
    original_files = table.read({FIRST}).inputFiles()
    for _ in range(2):
        merge(
            open_table(), rows((None, "a", 10), (SECOND, "b", 5)), add_up, Batch("load")
        )
    assert collect_sorted_rows(table.read()) == [
        (None, "a", 11),
        (FIRST, "a", 2),
        (SECOND, "a", 3),
        (SECOND, "b", 5),
    ]
    assert table.read({FIRST}).inputFiles() == original_files


def test_overwriting_partition_with_no_rows_empties_it(table, rows):
    table.replace(rows(), {FIRST})
    table.drop_dates({None})
    assert collect_sorted_rows(table.read()) == [(SECOND, "a", 3)]


def test_only_new_keys_are_appended(table, rows):
    batch_df = rows((FIRST, "a", 2), (FIRST, None, 7), (FIRST, None, 7))
    assert append_new_rows(table, batch_df, ["key"]) == 1
    assert collect_sorted_rows(table.read_last_append()) == [(FIRST, None, 7)]
    assert append_new_rows(table, batch_df, ["key"]) == 0


@pytest.mark.parametrize("few_keys", [0, bloom.FEW_KEYS])
def test_new_keys_are_detected_in_existing_new_and_null_partitions(
    open_table, rows, monkeypatch, few_keys
):
    monkeypatch.setattr(bloom, "FEW_KEYS", few_keys)
    table = open_table()
    dated_row = (FIRST, "a", 1)
    undated_row = (None, "b", 2)
    assert append_new_rows(table, rows(undated_row, undated_row), ["key"]) == 1
    assert append_new_rows(table, rows(undated_row, dated_row, dated_row), ["key"]) == 1
    table.drop_dates({None})
    assert (
        append_new_rows(table, rows(undated_row, dated_row, (SECOND, "c", 3)), ["key"])
        == 2
    )
    assert collect_sorted_rows(table.read()) == [
        undated_row,
        dated_row,
        (SECOND, "c", 3),
    ]


def test_new_partition_rows_are_shuffled_once(spark, rows, tmp_path, large_cluster):
    table = SavedTable(spark, str(tmp_path / "table"), "day", gather=True)
    table.append(rows((FIRST, "old", 0)))
    batch_df = rows((FIRST, "old", 0), *((SECOND, str(n), n) for n in range(1000)))
    with measured(spark, tmp_path / "events") as metrics:
        assert append_new_rows(table, batch_df, ["key"]) == 1000
    assert metrics["shuffled"] < 1100


def test_large_partition_is_deduplicated_across_multiple_tasks(
    spark, tmp_path, large_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "SLICE_BYTES", 1000)
    duplicates_df = spark.range(3000).select(
        F.lit(FIRST).alias("day"), (F.col("id") % 1000).alias("n")
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deduplicated_df = frames.distinct_gathered_by(duplicates_df, "day")
        numbers, partition_ids = zip(
            *deduplicated_df.select("n", F.spark_partition_id()).collect()
        )
    assert sorted(numbers) == list(range(1000)) and len(set(partition_ids)) > 1


def test_dropping_old_partitions_preserves_last_append_for_batch_replay(table, rows):
    table.append(rows((FIRST, "b", 4), (SECOND, "b", 5)), Batch("stream"))
    table.drop_dates({FIRST})
    assert collect_sorted_rows(table.read_last_append()) == [(SECOND, "b", 5)]


def test_repeated_appends_are_compacted_without_data_loss(
    table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved_table, "FOLDERS_PER_TIER", 3)
    monkeypatch.setattr(journal, "OWN_ENTRIES_KEPT", 2)
    for batch_id in range(6):
        table.append(rows((FIRST, "b", batch_id)), Batch("stream", batch_id))
    assert collect_sorted_rows(table.read().filter("key = 'b'").select("n")) == [
        (n,) for n in range(6)
    ]
    assert len({Path(file).parent for file in table.read({FIRST}).inputFiles()}) <= 3
    assert len(list(tmp_path.glob("table/_journal/[0-9]*.json"))) == 2


def test_partial_aggregate_compaction_preserves_totals(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved_table, "FOLDERS_PER_TIER", 2)
    agg_table = PartialAggregateTable(
        spark, str(tmp_path / "tally"), "day", ["key"], n="sum"
    )
    for batch_id in (*range(8), 7):
        agg_table.add(
            rows((FIRST, "a", batch_id), (None, "a", 100)), Batch("stream", batch_id)
        )
    assert collect_sorted_rows(spark.sql(agg_table.as_sql())) == [("a", 828)]
    assert collect_sorted_rows(spark.sql(agg_table.as_sql({None}))) == [("a", 800)]
    assert agg_table.parts.read({FIRST}).count() <= 4


def test_unused_folders_from_earlier_run_are_listed_but_not_deleted(
    spark, table, open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved_table, "KEEP_REPLACED", timedelta(0))
    (initial_write_dir,) = tmp_path.glob("table/write=*")
    reopened_table = open_table()
    for n in range(4):
        reopened_table.replace(rows((FIRST, "a", n)), {FIRST})

    assert (initial_write_dir / f"day={FIRST}").exists()
    assert len(list(tmp_path.glob("table/write=*"))) == 3
    unused_folders = find_unused_folders(spark, str(tmp_path))
    assert (
        len(unused_folders) == 2
        and f"file:{initial_write_dir}/day={FIRST}" in unused_folders
    )
    active_files = [
        file.replace("file://", "file:") for file in table.read().inputFiles()
    ]
    assert not any(
        file.startswith(folder) for file in active_files for folder in unused_folders
    )
