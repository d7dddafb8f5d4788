"""Parse polled listings, which contain one raw JSON string per cluster, job or run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from telemetry_marts.functions.payloads import variant_as_string, with_json_record
from telemetry_marts.sources.schemas import FEED_SCHEMAS

LINE_COLUMNS = tuple(FEED_SCHEMAS["raw_listing_lines"].names)


@dataclass(frozen=True)
class Listing:
    """A type of polled listing whose JSON bodies follow the schema of a raw feed.

    Attributes:
        label_fields: String fields that parse to null unless the value is a JSON string. Other
            string fields coerce non-string values to strings.
    """

    name: str
    feed: str
    id_field: str
    label_fields: tuple[str, ...] = ()

    def includes(self) -> Column:
        """Return a predicate matching the lines that belong to this listing."""
        return F.col("listing") == self.name

    def entries(
        self, lines_df: DataFrame, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse the valid lines into ``line_id``, ``polled_at`` and the feed's typed columns.

        Args:
            fields: Parse only these columns. Must include the ID field.
        """
        return self.usable(self.with_entry(lines_df.filter(self.includes()), fields))

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return this listing's invalid raw lines, with a ``reason`` of 'malformed' or 'no_id'."""
        parsed_df = self.with_entry(lines_df.filter(self.includes()), [self.id_field])
        return get_rejected_lines(parsed_df.withColumn("reason", self.flaw()))

    def with_entry(
        self, lines_df: DataFrame, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse each body into a struct column named after the listing.

        The struct is null if the line is malformed or belongs to another listing.
        """
        feed_schema = FEED_SCHEMAS[self.feed]
        field_types = {
            name: feed_schema[name].dataType for name in fields or feed_schema.names
        }
        label_fields = [name for name in field_types if name in self.label_fields]
        field_types |= dict.fromkeys(label_fields, VariantType())
        schema = StructType([StructField(*field) for field in field_types.items()])

        with_body_df = lines_df.withColumn(
            "own_body", F.when(self.includes(), F.col("body"))
        )
        entry = F.col(self.name)
        for name in label_fields:
            entry = entry.withField(name, variant_as_string(F.col(self.name)[name]))
        parsed_df = with_json_record(with_body_df, "own_body", schema, self.name)
        return parsed_df.withColumn(self.name, entry).drop("own_body")

    def flaw(self) -> Column:
        """Return the rejection reason for a line parsed by :meth:`with_entry`, or null if valid."""
        entry = F.col(self.name)
        return F.when(entry.isNull(), "malformed").when(
            entry[self.id_field].isNull(), "no_id"
        )

    def usable(self, parsed_df: DataFrame) -> DataFrame:
        """Filter already parsed lines to valid entries and flatten them; see :meth:`entries`."""
        valid_df = parsed_df.filter(F.col(self.name)[self.id_field].isNotNull())
        return valid_df.select("line_id", "polled_at", f"{self.name}.*")


CLUSTERS = Listing("clusters", "raw_clusters", "cluster_id", ("cluster_id", "state"))
JOBS = Listing("jobs", "raw_jobs", "job_id")
JOB_RUNS = Listing("job_runs", "raw_job_runs", "run_id")
LISTINGS = (CLUSTERS, JOBS, JOB_RUNS)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line once, adding a struct per listing and a ``reason`` for rejected lines."""
    reason = F.lit("unknown_listing")
    for listing in LISTINGS:
        lines_df = listing.with_entry(lines_df)
        reason = F.when(listing.includes(), listing.flaw()).otherwise(reason)
    return lines_df.withColumn("reason", reason)


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw columns and ``reason`` of the lines that have a rejection reason."""
    return lines_df.filter("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")
