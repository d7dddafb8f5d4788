SELECT catalog_name,
       count(*) AS table_count,
       count(*) FILTER (last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00')
           AS stale_table_count
FROM raw_tables
WHERE table_type = 'BASE TABLE'
GROUP BY ALL
