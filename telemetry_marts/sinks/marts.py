"""Storage and catalog registration for bronze, silver and gold tables."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemetry_marts.errors import MartsError, MissingTableError, UsageError
from telemetry_marts.files import SharedPath
from telemetry_marts.session import run_concurrently, scratch_path
from telemetry_marts.sinks.journal import Journal
from telemetry_marts.sinks.saved_table import SavedTable, TableState
from telemetry_marts.sinks.statements import IDENTIFIER, identifier, quote_string

if TYPE_CHECKING:
    import pandas

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class WriteResult:
    """The outcome of a write: ``status`` is 'written', or 'skipped' if the table was unchanged."""

    layer: str
    table_name: str
    row_count: int
    status: str


class Marts:
    """Tables named ``<namespace>_<layer>.<table>`` and stored under ``<root>/<layer>/<table>``.

    Initialization creates any missing layer schemas and registers the existing tables and views
    under ``root``, so their names also resolve in later sessions without a metastore.
    Catalog tables that were not registered from this root are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "health",
        catalog: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        self.namespace = namespace
        self._prefix = ".".join(
            map(identifier, [catalog, namespace] if catalog else [namespace])
        )
        self._description = f"Kept by telemetry-marts in {self.root}"
        self._views = Journal(self.root / "_views")
        for layer in LAYERS:
            location = quote_string(str(self.root / layer))
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.database(layer)} LOCATION {location}"
            )
        self._register_saved()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Marts:
        """Create empty marts with a unique namespace and scratch directory, for a one-off run."""
        return cls(
            spark, scratch_path(spark, "marts"), f"scratch_{uuid.uuid4().hex[:12]}"
        )

    def database(self, layer: str) -> str:
        """Return the layer's database name in the catalog."""
        if layer not in LAYERS:
            raise UsageError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        return f"{self._prefix}_{layer}"

    def full_name(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.database(layer)}.{identifier(name)}"

    def state(self, layer: str, name: str) -> TableState | None:
        """Return the table's last committed state, or None if it has no commits."""
        return self._saved(layer, name).state()

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table or view from the catalog."""
        full_name = self.full_name(layer, name)
        if not self.spark.catalog.tableExists(full_name):
            raise MissingTableError(
                f"{full_name} does not exist; refresh the {layer} layer first"
            )
        return self.spark.table(full_name)

    def write(
        self,
        layer: str,
        name: str,
        df: DataFrame | pandas.DataFrame,
        keep_if_empty: bool = False,
        note: dict[str, Any] | None = None,
    ) -> WriteResult:
        """Overwrite a table. Readers see the previous snapshot until the write completes.

        Args:
            keep_if_empty: If ``df`` is empty, leave the table unchanged, or create it empty if it
                is missing. An empty pandas DataFrame has no inferable schema and is always skipped.
            note: Metadata stored with the commit; see :meth:`state`.
        """
        if not isinstance(df, DataFrame):
            if df.empty:
                return WriteResult(layer, name, 0, "skipped")
            df = self.spark.createDataFrame(df)
        table = self._saved(layer, name)
        catalog_location = self._registered_at(layer, name)
        row_count = table.replace(df, keep_if_empty=keep_if_empty, note=note)
        self._register(layer, name, table.state(), catalog_location)
        status = "skipped" if keep_if_empty and row_count == 0 else "written"
        return WriteResult(layer, name, row_count, status)

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view. ``{layer}`` in ``query`` expands to the layer's database."""
        self._create_view(layer, name, query)
        self._views.add({**(self._views.latest() or {}), f"{layer}.{name}": query})

    def _saved(self, layer: str, name: str) -> SavedTable:
        self.full_name(layer, name)
        return SavedTable(self.spark, f"{self.root}/{layer}/{name}")

    def _table_folders(self) -> list[tuple[str, str]]:
        return [
            (layer, name)
            for layer in LAYERS
            for name in (self.root / layer).names()
            if IDENTIFIER.fullmatch(name)
        ]

    def _register_saved(self) -> None:
        def register_table(table_id: tuple[str, str]) -> None:
            # Read the catalog first, so the state is never older than the catalog entry even if
            # another process refreshes the table concurrently.
            catalog_location = self._registered_at(*table_id)
            if state := self.state(*table_id):
                self._register(*table_id, state, catalog_location)

        run_concurrently(self.spark, register_table, self._table_folders())
        for view, query in (self._views.latest() or {}).items():
            self._create_view(*view.split("."), query)

    def _registered_at(self, layer: str, name: str) -> str | None:
        """Return the table's location in the catalog, or None if it is not registered.

        Raises:
            MartsError: If the name is used by a table that was not registered from this root.
        """
        full_name = self.full_name(layer, name)
        if not self.spark.catalog.tableExists(full_name):
            return None
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {full_name} AS JSON").first()[0]
        )
        if metadata.get("comment") != self._description:
            raise MartsError(
                f"{full_name} belongs to someone else; choose another namespace"
            )
        return metadata["location"]

    def _register(
        self, layer: str, name: str, state: TableState, catalog_location: str | None
    ) -> None:
        """Point an external table at the snapshot. Dropping an external table keeps its files."""
        full_name = self.full_name(layer, name)
        schema = StructType.fromJson(state.schema)
        (snapshot,) = state.folders
        location = f"{self.root}/{layer}/{name}/{snapshot}"
        if catalog_location:
            if catalog_location.endswith(snapshot):
                return
            if (
                self.spark.table(full_name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {full_name} SET LOCATION {quote_string(location)}"
                )
                return
            self.spark.sql(f"DROP TABLE {full_name}")
        self.spark.catalog.createTable(
            full_name, location, "parquet", schema, self._description
        )

    def _create_view(self, layer: str, name: str, query: str) -> None:
        definition = query.replace("{layer}", self.database(layer))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(layer, name)} AS {definition}"
        )
