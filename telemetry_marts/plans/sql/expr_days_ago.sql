SELECT catalog_name, schema_name, table_name, last_access_time,
       last_access_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00' AS is_recent,
       (last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00') IS TRUE AS is_stale
FROM raw_tables
