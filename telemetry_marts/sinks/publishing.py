"""Serve the result of a load or streaming job while the job is running.

A job defines its result as a SQL query over its tables' data directories after each batch.
Publishing stores only that query, so its cost is independent of the result size. The directories
are immutable, so readers only see complete batches, even when the result spans several tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemetry_marts.errors import MartsError, MissingTableError
from telemetry_marts.files import SharedPath
from telemetry_marts.sinks.journal import Journal
from telemetry_marts.sinks.saved_table import JOURNAL_DIR
from telemetry_marts.sinks.statements import identifier, empty_subquery, quote_string

PUBLISHED_DIR = "_published"


class LiveJob(ABC):
    """Base class for jobs that maintain tables under ``root`` and publish there after each batch.

    Attributes:
        result_name: The name of the job's directory and view in :class:`LiveResults`.
        result_columns: The result schema as a DDL string; it also applies before the first batch.
        view: An optional catalog view kept in sync with the published result.
    """

    result_name: ClassVar[str]
    result_columns: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.view: str | None = None
        self._published = Journal(SharedPath(spark, root) / PUBLISHED_DIR)

    @abstractmethod
    def result_sql(self) -> str:
        """Return a query over the current table snapshots with at least the result columns."""

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.spark.sql(self._statement())

    def publish(self) -> None:
        """Make the current result visible to readers."""
        statement = self._statement()
        self._published.add({"statement": statement})
        if self.view:
            _define_view(self.spark, self.view, statement)

    def has_tables(self) -> bool:
        return bool(SharedPath(self.spark, self.root).paths(f"*/{JOURNAL_DIR}"))

    def _statement(self) -> str:
        schema = StructType.fromDDL(self.result_columns)
        subquery = (
            f"({self.result_sql()})" if self.has_tables() else empty_subquery(schema)
        )
        return f"SELECT {', '.join(schema.names)} FROM {subquery}"


Job = TypeVar("Job", bound=LiveJob)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the result in ``root`` as of the job's last completed batch, from any process."""
    statement = _published_statement(SharedPath(spark, root))
    if statement is None:
        raise MissingTableError(f"No result has been published in {root}")
    return spark.sql(statement)


class LiveResults:
    """Exposes the results of jobs under ``<root>/<name>`` as views named ``<namespace>.<name>``.

    With a shared metastore, every session sees the views update after each batch. Without one,
    call :meth:`register` to create point-in-time views, or use :meth:`read`.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = "health_live"
    ) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        self.namespace = identifier(namespace)
        owner_comment = f"Kept by telemetry-marts in {self.root}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace}"
            f" COMMENT {quote_string(owner_comment)} LOCATION {quote_string(str(self.root))}"
        )
        if spark.catalog.getDatabase(self.namespace).description != owner_comment:
            raise MartsError(
                f"{namespace} belongs to someone else; choose another namespace"
            )

    def open(self, job_class: type[Job], *args: object, **kwargs: object) -> Job:
        """Create a job whose result view is available immediately and updated after each batch."""
        name = job_class.result_name
        job = job_class(self.spark, str(self.root / name), *args, **kwargs)
        job.view = f"{self.namespace}.{name}"
        if not job.has_tables():
            job.publish()
        elif not self.spark.catalog.tableExists(job.view):
            self._register(name)
        return job

    def names(self) -> list[str]:
        """Return the names of all published results."""
        return [path.split("/")[-2] for path in self.root.paths(f"*/{PUBLISHED_DIR}")]

    def read(self, name: str) -> DataFrame:
        """Read a result as of its job's last completed batch."""
        return read_published(self.spark, str(self.root / identifier(name)))

    def register(self) -> None:
        """Register a view for each published result in this session's catalog."""
        for name in self.names():
            self._register(name)

    def _register(self, name: str) -> None:
        if statement := _published_statement(self.root / name):
            _define_view(self.spark, f"{self.namespace}.{identifier(name)}", statement)


def _published_statement(root: SharedPath) -> str | None:
    return (Journal(root / PUBLISHED_DIR).latest() or {}).get("statement")


def _define_view(spark: SparkSession, view: str, statement: str) -> None:
    # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
    ddl_command = (
        "ALTER VIEW" if spark.catalog.tableExists(view) else "CREATE VIEW IF NOT EXISTS"
    )
    spark.sql(f"{ddl_command} {view} AS {statement}")
