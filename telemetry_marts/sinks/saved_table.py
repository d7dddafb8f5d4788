"""A Parquet table with atomic, idempotent commits.

Overwriting Parquet in place loses the table if the job fails midway, and retrying an append
duplicates rows. Instead, each write goes to a new folder and is then committed by a journal entry
that lists the table's active folders and the batches applied so far.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemetry_marts.errors import MissingTableError
from telemetry_marts.files import SharedPath
from telemetry_marts.frames import (
    distinct_gathered_by,
    create_empty_df,
    gathered_by,
    write_and_count,
)
from telemetry_marts.sinks.journal import Journal
from telemetry_marts.sinks.statements import empty_subquery, quote_string

logger = logging.getLogger(__name__)

JOURNAL_DIR = "_journal"

# Each append adds one folder per date. Once a partition has this many folders in one tier, they are
# compacted into a single folder of the next tier, which keeps write amplification low.
FOLDERS_PER_TIER = 16

# Retention period for superseded folders, so that in-flight readers can finish.
KEEP_REPLACED = timedelta(days=1)

Dates = Collection[date | None]


class Batch(NamedTuple):
    """An idempotency key for a write: reapplying the same batch is a no-op.

    Attributes:
        origin: The name of a one-off load, or of a stream of numbered batches.
        number: The sequence number within that stream.
    """

    origin: str
    number: int = 0


@dataclass(frozen=True)
class TableState:
    """A journal entry: the schema, active folders, last appended folders and applied batches."""

    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)


class SavedTable:
    """A table stored under ``path``, optionally partitioned by a date column.

    Folders written by this instance are deleted on commit once they have been superseded for a day.
    Folders from earlier runs are never deleted; :meth:`unused_folders` lists them.

    Args:
        gather: Repartition by date before each write. This avoids small files when writes span
            many dates, but is an unnecessary shuffle when they span only two or three.
        fold: Pre-aggregates rows during compaction. Must preserve the table's logical contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        gather: bool = False,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.date_column = date_column
        self._gather = gather
        self._fold = fold
        self._journal = Journal(self.path / JOURNAL_DIR)
        self._own_writes: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    def state(self) -> TableState | None:
        """Return the latest committed state, or None if nothing has been committed."""
        entry = self._journal.latest()
        return TableState(**entry) if entry else None

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same origin, has been committed."""
        state = self.state() if batch else None
        is_applied = (
            state is not None and state.batches.get(batch.origin, -1) >= batch.number
        )
        if is_applied:
            logger.info("%s already holds %s", self.path, batch)
        return is_applied

    def dates(self) -> set[date | None]:
        """Return the dates of non-empty partitions, or ``{None}`` for an unpartitioned table."""
        state = self.state()
        return (
            {_parse_partition_date(folder) for folder in state.folders}
            if state
            else set()
        )

    def last_append_dates(self) -> set[date | None]:
        """Return the partition dates covered by :meth:`read_last_append`."""
        return {
            _parse_partition_date(folder) for folder in self._required_state().appended
        }

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the table, optionally limited to the given date partitions."""
        state = self._required_state()
        return self._read_folders(state, _filter_by_dates(state.folders, dates))

    def as_sql(self, dates: Dates | None = None) -> str:
        """Return :meth:`read` as a subquery over the current snapshot, usable in any session."""
        state = self._required_state()
        schema = StructType.fromJson(state.schema)
        folders = _filter_by_dates(state.folders, dates)
        if not folders:
            return empty_subquery(schema)
        root = str(self.path.absolute())
        columns = (
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
        path_glob = f"{root}/{{{','.join(folders)}}}".replace("`", "``")
        relation = f"parquet.`{path_glob}` WITH (basePath {quote_string(root)})"
        return f"(SELECT {', '.join(columns)} FROM {relation})"

    def read_last_append(self) -> DataFrame:
        """Read the rows added by the latest write, if it was an :meth:`append`."""
        state = self._required_state()
        return self._read_folders(state, state.appended)

    def replace(
        self,
        df: DataFrame,
        dates: Dates | None = None,
        batch: Batch | None = None,
        keep_if_empty: bool = False,
        note: dict[str, Any] | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        If ``dates`` is given, only those partitions and the ones present in ``df`` are overwritten.
        ``df`` may be derived from the table itself.
        """
        if self.has_applied(batch):
            return 0
        new_folders, row_count = self._write(df)
        old = self.state()
        if old and keep_if_empty and row_count == 0:
            new = old
        else:
            retained_folders = []
            if old and dates is not None:
                retained_folders = _exclude_dates(
                    old.folders, {*dates, *map(_parse_partition_date, new_folders)}
                )
            new = TableState(df.schema.jsonValue(), retained_folders + new_folders)
        self._commit(old, replace(new, note=note or {}), batch)
        return row_count

    def append(
        self, df: DataFrame, batch: Batch | None = None, distinct: bool = False
    ) -> int:
        """Append ``df``, deduplicated if ``distinct``, and return the number of rows written."""
        if self.has_applied(batch):
            return 0
        new_folders, row_count = self._write(df, distinct=distinct)
        old = self.state()
        folders = self._compacted(old) if old else []
        self._commit(
            old,
            TableState(df.schema.jsonValue(), folders + new_folders, new_folders),
            batch,
        )
        return row_count

    def drop_dates(self, dates: Dates) -> None:
        """Drop the given date partitions as a metadata-only operation."""
        if dates:
            old = self._required_state()
            remaining = (
                _exclude_dates(folders, dates)
                for folders in (old.folders, old.appended)
            )
            self._commit(old, TableState(old.schema, *remaining), None)

    def unused_folders(self) -> list[str]:
        """List folders from superseded versions and aborted writes, for a retention job to delete."""
        state = self.state()
        active_folders = set(state.folders if state else ())
        active_write_folders = _get_write_folders(active_folders)
        folders = [
            name
            for name in self.path.names("write=*")
            if name not in active_write_folders
        ]
        for write_folder in active_write_folders:
            folders += [
                f"{write_folder}/{name}"
                for name in (self.path / write_folder).names("*=*")
            ]
        return sorted(
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        )

    def _required_state(self) -> TableState:
        state = self.state()
        if state is None:
            raise MissingTableError(f"No table has been saved in {self.path}")
        return state

    def _read_folders(self, state: TableState, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def _write(
        self, df: DataFrame, tier: int = 0, distinct: bool = False
    ) -> tuple[list[str], int]:
        write_folder = f"write=w{uuid.uuid4().hex[:12]}-{tier}"
        if self.date_column and self._gather:
            df = (distinct_gathered_by if distinct else gathered_by)(
                df, self.date_column
            )
        elif distinct:
            df = df.distinct()
        row_count = write_and_count(df, f"{self.path}/{write_folder}", self.date_column)
        logger.info("Wrote %d rows to %s/%s", row_count, self.path, write_folder)
        self._own_writes.add(write_folder)
        return self._folders_of(write_folder), row_count

    def _folders_of(self, write_folder: str) -> list[str]:
        if not self.date_column:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in (self.path / write_folder).names(f"{self.date_column}=*")
        ]

    def _compacted(self, state: TableState) -> list[str]:
        folder_counts = Counter(
            (_parse_tier(folder), _parse_partition_date(folder))
            for folder in state.folders
        )
        to_compact = [
            f
            for f in state.folders
            if folder_counts[_parse_tier(f), _parse_partition_date(f)]
            >= FOLDERS_PER_TIER
        ]
        folders = [folder for folder in state.folders if folder not in to_compact]
        for tier in sorted(set(map(_parse_tier, to_compact))):
            tier_df = self._read_folders(
                state, [f for f in to_compact if _parse_tier(f) == tier]
            )
            folders += self._write(self._fold(tier_df), tier + 1)[0]
        return folders

    def _commit(
        self, old: TableState | None, new: TableState, batch: Batch | None
    ) -> None:
        batches = dict(old.batches) if old else {}
        if batch:
            batches[batch.origin] = batch.number
        self._journal.add(asdict(replace(new, batches=batches)))
        now = time.monotonic()
        for write_folder in self._own_writes - _get_write_folders(new.folders):
            if (
                now - self._replaced_at.setdefault(write_folder, now)
                > KEEP_REPLACED.total_seconds()
            ):
                (self.path / write_folder).remove()
                self._own_writes.remove(write_folder)
                del self._replaced_at[write_folder]


def find_unused_folders(spark: SparkSession, root: str) -> list[str]:
    """List :meth:`SavedTable.unused_folders` for the mart or job tables under ``root``.

    An in-progress write is indistinguishable from an aborted one, so only call this while no job
    is writing there.
    """
    root_path = SharedPath(spark, root)
    journals = root_path.paths(f"*/{JOURNAL_DIR}") + root_path.paths(
        f"*/*/{JOURNAL_DIR}"
    )
    tables = (
        SavedTable(spark, journal.removesuffix(f"/{JOURNAL_DIR}"))
        for journal in journals
    )
    return [folder for table in tables for folder in table.unused_folders()]


def _parse_partition_date(folder: str) -> date | None:
    value = folder.partition("/")[2].partition("=")[2]
    return (
        None
        if value in ("", "__HIVE_DEFAULT_PARTITION__")
        else date.fromisoformat(value)
    )


def _parse_tier(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-")[2] or 0)


def _filter_by_dates(folders: Iterable[str], dates: Dates | None) -> list[str]:
    return [
        folder
        for folder in folders
        if dates is None or _parse_partition_date(folder) in dates
    ]


def _exclude_dates(folders: Iterable[str], dates: Dates) -> list[str]:
    return [folder for folder in folders if _parse_partition_date(folder) not in dates]


def _get_write_folders(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}
