SELECT catalog_name, schema_name, table_name, row_count, last_access_time
FROM raw_tables
WHERE table_type = 'BASE TABLE'
