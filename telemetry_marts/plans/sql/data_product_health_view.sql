SELECT catalog_name, schema_name, table_name, row_count, last_access_time,
       if(last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00', 'stale', 'active')
           AS access_status
FROM raw_tables
WHERE table_type = 'BASE TABLE'
