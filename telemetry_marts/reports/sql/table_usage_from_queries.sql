WITH reads AS (
    SELECT query_id, start_time,
           unnest(regexp_extract_all(
               lower(query_text), '\b(?:from|join|using)\s+([a-z0-9_]+\.[a-z0-9_]+\.[a-z0-9_]+)', 1
           )) AS name
    FROM raw_query_history
    WHERE error_message IS NULL AND start_time IS NOT NULL
)
SELECT catalog_name, schema_name, table_name,
       count(DISTINCT query_id) AS reading_queries,
       max(start_time) AS last_read_at,
       if(last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00', 'stale', 'active')
           AS access_status,
       (last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00'
        AND max(start_time) >= TIMESTAMPTZ '2024-01-27 00:00:00+00') IS TRUE AS stale_but_read
FROM raw_tables
LEFT JOIN reads ON name = lower(catalog_name || '.' || schema_name || '.' || table_name)
WHERE table_type = 'BASE TABLE'
GROUP BY catalog_name, schema_name, table_name, last_access_time
