"""Declared schemas of the raw feeds. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
EPOCH_MS = LongType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_JOB_SETTINGS = _struct(
    name=TEXT,
    schedule=_struct(cron=TEXT, pause_status=TEXT),
    max_concurrent_runs=INTEGER,
    timeout_seconds=INTEGER,
)

FEED_SCHEMAS: dict[str, StructType] = {
    "raw_clusters": _struct(
        cluster_id=TEXT,
        cluster_name=TEXT,
        state=TEXT,
        state_message=TEXT,
        start_time=EPOCH_MS,
        terminated_time=EPOCH_MS,
        cluster_source=TEXT,
        node_type_id=TEXT,
        driver_node_type_id=TEXT,
        spark_version=TEXT,
        num_workers=INTEGER,
        autotermination_minutes=INTEGER,
        enable_elastic_disk=BOOLEAN,
        policy_id=TEXT,
        single_user_name=TEXT,
        creator_user_name=TEXT,
    ),
    "raw_job_runs": _struct(
        run_id=INTEGER,
        job_id=INTEGER,
        run_name=TEXT,
        state=_struct(result_state=TEXT, life_cycle_state=TEXT, state_message=TEXT),
        start_time=EPOCH_MS,
        end_time=EPOCH_MS,
        trigger=TEXT,
        run_type=TEXT,
        attempt_number=INTEGER,
    ),
    "raw_jobs": _struct(job_id=INTEGER, settings=_JOB_SETTINGS),
    "raw_job_polls": _struct(
        job_id=INTEGER, polled_at=TIMESTAMP, settings=_JOB_SETTINGS
    ),
    "raw_dlt_definitions": _struct(
        pipeline_id=TEXT,
        name=TEXT,
        state=TEXT,
        cluster_id=TEXT,
        creator_user_name=TEXT,
        latest_updates=ArrayType(
            _struct(update_id=TEXT, state=TEXT, creation_time=EPOCH_MS)
        ),
        channel=TEXT,
        continuous=BOOLEAN,
        development=BOOLEAN,
    ),
    "raw_warehouses": _struct(
        id=TEXT,
        name=TEXT,
        state=TEXT,
        cluster_size=TEXT,
        min_num_clusters=INTEGER,
        max_num_clusters=INTEGER,
        auto_stop_mins=INTEGER,
        spot_instance_policy=TEXT,
        enable_photon=BOOLEAN,
        warehouse_type=TEXT,
        num_active_sessions=INTEGER,
        num_clusters=INTEGER,
    ),
    "raw_query_history": _struct(
        query_id=TEXT,
        query_text=TEXT,
        statement_type=TEXT,
        duration_ms=INTEGER,
        user_email=TEXT,
        session_id=TEXT,
        warehouse_id=TEXT,
        catalog_name=TEXT,
        schema_name=TEXT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        error_message=TEXT,
        rows_produced=INTEGER,
        data_scanned_bytes=INTEGER,
    ),
    "raw_job_history": _struct(
        job_id=INTEGER,
        run_id=INTEGER,
        job_name=TEXT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        duration_ms=INTEGER,
        trigger_type=TEXT,
        result_state=TEXT,
        error_message=TEXT,
        run_type=TEXT,
    ),
    "raw_cluster_metadata": _struct(
        cluster_id=TEXT,
        cluster_name=TEXT,
        state=TEXT,
        node_type_id=TEXT,
        driver_node_type_id=TEXT,
        spark_version=TEXT,
        autotermination_minutes=INTEGER,
        enable_elastic_disk=BOOLEAN,
        cluster_source=TEXT,
        creator_user_name=TEXT,
        first_start_time=TIMESTAMP,
        last_start_time=TIMESTAMP,
        last_activity_time=TIMESTAMP,
        current_num_workers=INTEGER,
        target_num_workers=INTEGER,
    ),
    "raw_tables": _struct(
        catalog_name=TEXT,
        schema_name=TEXT,
        table_name=TEXT,
        table_type=TEXT,
        data_source_format=TEXT,
        row_count=INTEGER,
        table_size_bytes=INTEGER,
        created_at=TIMESTAMP,
        last_altered_at=TIMESTAMP,
        last_access_time=TIMESTAMP,
    ),
    "raw_diagnostics": _struct(
        time_generated=TIMESTAMP,
        category=TEXT,
        status_s=TEXT,
        properties_s=TEXT,
        resource_id=TEXT,
        time_received=TIMESTAMP,
    ),
    "raw_listing_lines": _struct(
        line_id=INTEGER, listing=TEXT, polled_at=TIMESTAMP, body=TEXT
    ),
    "raw_log_shards": _struct(
        shard_id=INTEGER,
        column_names=ArrayType(TEXT),
        row_values=ArrayType(ArrayType(TEXT)),
    ),
}

# Maps each event feed to its event time column.
EVENT_TIME_COLUMNS = {
    "raw_diagnostics": "time_generated",
    "raw_job_history": "start_time",
    "raw_query_history": "start_time",
}

# Optional partition column for event feeds: the UTC date of the event time.
EVENT_DATE = "event_date"
