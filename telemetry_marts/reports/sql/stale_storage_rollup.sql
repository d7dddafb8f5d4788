WITH base_tables AS (
    SELECT *, last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00' AS stale
    FROM raw_tables
    WHERE table_type = 'BASE TABLE'
)
SELECT CASE grouping(catalog_name, schema_name) WHEN 0 THEN 'schema' WHEN 1 THEN 'catalog'
            ELSE 'all' END AS grouped_by,
       catalog_name, schema_name,
       count(*) AS table_count,
       count(*) FILTER (stale) AS stale_table_count,
       coalesce(sum(table_size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(table_size_bytes) FILTER (stale), 0)::BIGINT AS stale_bytes,
       stale_bytes / nullif(total_bytes, 0) AS stale_byte_share
FROM base_tables
GROUP BY ROLLUP (catalog_name, schema_name)
