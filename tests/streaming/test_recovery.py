"""Tests that streaming jobs match batch results despite out-of-order rows and repeated crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from telemetry_marts import read_feed
from telemetry_marts.registry import STREAM_JOBS, discover_batch_jobs
from telemetry_marts.sinks.saved_table import Batch, SavedTable
from tests.comparing import assert_matches_sql
from tests.feeds import FIXED_SETTINGS

NUM_FILES = 3
CRASHING_BATCH = Batch("stream", 1)
CRASH_MESSAGE = "crash made up for the test"


@pytest.fixture(scope="module")
def crashed_tables():
    """Inject one job crash per table, right after the table commits the middle batch."""
    crashed_paths = set()

    def inject_crash(write):
        def write_then_crash(table, *args, **kwargs):
            result = write(table, *args, **kwargs)
            if (
                table.has_applied(CRASHING_BATCH)
                and str(table.path) not in crashed_paths
            ):
                crashed_paths.add(str(table.path))
                raise ConnectionError(CRASH_MESSAGE)
            return result

        return write_then_crash

    patches = {
        "replace": inject_crash(SavedTable.replace),
        "append": inject_crash(SavedTable.append),
    }
    with patch.multiple(SavedTable, **patches):
        yield crashed_paths


def write_shuffled_inbox_files(inbox: Path, feed_file: str) -> None:
    table = pq.read_table(feed_file)
    indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    inbox.mkdir()
    for i in range(NUM_FILES):
        pq.write_table(table.take(indices[i::NUM_FILES]), inbox / f"{i}.parquet")


@pytest.fixture(scope="module")
def finished_jobs(spark, odd_feeds, crashed_tables, tmp_path_factory):
    def run_with_restarts(job_class, work_dir):
        write_shuffled_inbox_files(
            work_dir / "inbox", f"{odd_feeds}/{job_class.feed}.parquet"
        )
        feeds = job_class.static_feeds.items()
        static_dfs = {
            arg_name: read_feed(spark, odd_feeds, feed) for arg_name, feed in feeds
        }
        while True:
            job = job_class(spark, str(work_dir / "job"), FIXED_SETTINGS, **static_dfs)
            try:
                job.catch_up(str(work_dir / "inbox"), files_per_batch=1)
                return job
            except StreamingQueryException as error:
                if CRASH_MESSAGE not in str(error):
                    raise

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_with_restarts, job_class, tmp_path_factory.mktemp(name)
            )
            for name, job_class in STREAM_JOBS.items()
        }


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_late_rows_and_crashes_do_not_change_the_result(
    finished_jobs, crashed_tables, odd_feeds, name
):
    job = finished_jobs[name].result()
    assert any(path.startswith(job.root) for path in crashed_tables.copy())
    assert_matches_sql(job.read(), discover_batch_jobs()[job.result_name], odd_feeds)
