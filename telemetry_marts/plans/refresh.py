"""Scheduled jobs: single-layer refreshes and a resumable full refresh of all three layers."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame

from telemetry_marts.errors import MartsError, RefreshStopped, UsageError
from telemetry_marts.frames import cached
from telemetry_marts.layers.bronze import aggregate_log_counts, select_log_rollup
from telemetry_marts.layers.views import publish_views
from telemetry_marts.plans.tables import (
    BRONZE,
    GOLD,
    LOG_FEED,
    SILVER,
    SOURCE_GROUPS,
    TABLES,
    Table,
    derive_table,
    get_upstream_feeds,
)
from telemetry_marts.session import run_concurrently
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.journal import Journal
from telemetry_marts.sinks.marts import Marts, WriteResult
from telemetry_marts.sources.feeds import Source, has_feed, require_columns

logger = logging.getLogger(__name__)


class Refresh:
    """Rebuilds mart tables using a single as-of timestamp.

    Within a layer, all query plans are resolved before the first write, so a missing input fails
    before any table is modified. The layer's tables are then written concurrently.
    """

    def __init__(
        self, marts: Marts, settings: Settings, note: dict[str, Any] | None = None
    ):
        self.marts = marts
        self.settings = settings
        self._note = {"as_of": settings.as_of.isoformat(), **(note or {})}

    def bronze(
        self, source: Source, groups: Collection[str] = SOURCE_GROUPS
    ) -> list[WriteResult]:
        """Overwrite the bronze tables of the given source groups, reading only their feeds.

        An empty extract leaves its table unchanged. If the source has no diagnostics log, the
        log tables are reported as skipped.
        """
        if unknown := set(groups) - set(SOURCE_GROUPS):
            raise UsageError(
                f"Unknown source groups {sorted(unknown)}; known are {SOURCE_GROUPS}"
            )
        return self.from_feeds(source, [t for t in BRONZE if t.source_group in groups])

    def silver(self) -> list[WriteResult]:
        """Rebuild the silver tables from the persisted bronze tables and publish their views."""
        results = self.from_saved(SILVER)
        publish_views(self.marts, self.settings)
        return results

    def gold(self) -> list[WriteResult]:
        """Rebuild the gold tables from the persisted silver tables."""
        return self.from_saved(GOLD)

    def from_feeds(self, source: Source, tables: Sequence[Table]) -> list[WriteResult]:
        """Write tables of any layer directly from the feeds, without persisting upstream layers.

        Multiple log rollups share a single scan of the diagnostics log.
        """
        spark, settings = self.marts.spark, self.settings
        rollups = [table for table in tables if table.source_group == "log"]
        if rollups and not has_feed(spark, source, LOG_FEED):
            logger.warning("Skipping the log group: the source has no %s", LOG_FEED)
            results = self.from_feeds(
                source, [table for table in tables if table not in rollups]
            )
            return results + [
                WriteResult(t.layer, t.name, 0, "skipped") for t in rollups
            ]

        for feed in get_upstream_feeds(tables):
            require_columns(spark, source, feed)
        cache_context = nullcontext()
        if len(rollups) > 1:
            cache_context = cached(
                aggregate_log_counts(
                    derive_table(spark, source, LOG_FEED, settings), settings
                )
            )
        with cache_context as log_counts_df:

            def build_df(table: Table) -> DataFrame:
                if log_counts_df is not None and table in rollups:
                    return select_log_rollup(log_counts_df, table.name)
                return derive_table(spark, source, table.name, settings)

            return self._write(tables, build_df)

    def from_saved(self, tables: Sequence[Table]) -> list[WriteResult]:
        """Write silver or gold tables from the persisted tables of the upstream layer."""
        return self._write(
            tables, lambda table: table.build(self._read_saved, self.settings)
        )

    def _read_saved(self, name: str) -> DataFrame:
        table = TABLES[name]
        if table.source_group == "log" and self.marts.state(table.layer, name) is None:
            return derive_table(self.marts.spark, {}, name, self.settings)
        return self.marts.read(table.layer, name)

    def _write(
        self, tables: Sequence[Table], build_df: Callable[[Table], DataFrame]
    ) -> list[WriteResult]:
        def write_table(table_and_df: tuple[Table, DataFrame]) -> WriteResult:
            table, df = table_and_df
            result = self.marts.write(
                table.layer,
                table.name,
                df,
                keep_if_empty=table in BRONZE,
                note=self._note,
            )
            if result.status == "skipped":
                logger.warning("Left %s as it was: its extract has no rows", table.name)
            return result

        spark = self.marts.spark
        return run_concurrently(
            spark, write_table, zip(tables, run_concurrently(spark, build_df, tables))
        )


def run_full_refresh(
    marts: Marts, source: Source, settings: Settings, stop_after: str | None = None
) -> list[WriteResult]:
    """Refresh bronze, silver and gold in order, each from the persisted upstream layer.

    The settings are written to the journal first, and each completed table is tagged with the
    refresh ID. This is all the state that :func:`resume_full_refresh` needs.

    Args:
        stop_after: Raise ``RefreshStopped`` once this table and all preceding tables are written,
            for example to inspect them before the dashboards change.
    """
    if stop_after is not None and stop_after not in TABLES:
        raise UsageError(f"Unknown table {stop_after!r}")
    record = {
        "refresh_id": uuid.uuid4().hex,
        "attempt": 1,
        "settings": settings.to_dict(),
    }
    return _run_refresh_attempt(marts, source, record, stop_after)


def resume_full_refresh(marts: Marts, source: Source) -> list[WriteResult]:
    """Write the pending tables of the latest full refresh, using its original as-of timestamp."""
    record = _refresh_journal(marts).latest()
    if record is None:
        raise MartsError(f"No full refresh has been started in {marts.root}")
    if record.get("finished"):
        return []
    return _run_refresh_attempt(
        marts, source, {**record, "attempt": record["attempt"] + 1}, None
    )


def _run_refresh_attempt(
    marts: Marts, source: Source, record: dict[str, Any], stop_after: str | None
) -> list[WriteResult]:
    _refresh_journal(marts).add(record)
    note = {"refresh_id": record["refresh_id"], "attempt": record["attempt"]}
    refresh = Refresh(marts, Settings.from_dict(record["settings"]), note)

    def is_finished(table: Table) -> bool:
        state = marts.state(table.layer, table.name)
        return (
            state is not None and state.note.get("refresh_id") == record["refresh_id"]
        )

    results = []
    for layer in (BRONZE, SILVER, GOLD):
        table_names = [table.name for table in layer]
        targets = (
            layer[: table_names.index(stop_after) + 1]
            if stop_after in table_names
            else layer
        )
        pending = [table for table in targets if not is_finished(table)]
        results += (
            refresh.from_feeds(source, pending)
            if layer is BRONZE
            else refresh.from_saved(pending)
        )
        if stop_after in table_names:
            raise RefreshStopped(
                f"Stopped after {stop_after}; resume the refresh to finish it"
            )
        if layer is SILVER:
            publish_views(marts, refresh.settings)
    _refresh_journal(marts).add({**record, "finished": True})
    return results


def _refresh_journal(marts: Marts) -> Journal:
    return Journal(marts.root / "_refreshes")
