WITH listings AS (
    SELECT 'clusters' AS table_name, 'api' AS source_group, count(*) AS row_count FROM raw_clusters
    UNION ALL SELECT 'job_runs', 'api', count(*) FROM raw_job_runs
    UNION ALL SELECT 'pipelines', 'api', count(*) FROM raw_jobs
    UNION ALL SELECT 'dlt_pipelines', 'api', count(*) FROM raw_dlt_definitions
    UNION ALL SELECT 'sql_warehouses', 'api', count(*) FROM raw_warehouses
),
clocks AS (
    SELECT unnest([TIMESTAMPTZ '2024-02-02 00:00:00+00', TIMESTAMPTZ '2024-02-03 00:00:00+00'])
        AS clock
),
extracts AS (
    SELECT *, TIMESTAMPTZ '2024-02-02 00:00:00+00' AS clock FROM listings
    UNION ALL
    SELECT 'sql_query_history', 'system',
           (SELECT count(*) FROM raw_query_history WHERE start_time >= clock - INTERVAL 30 DAY), clock
    FROM clocks
    UNION ALL
    SELECT 'job_history', 'system',
           (SELECT count(*) FROM raw_job_history WHERE start_time >= clock - INTERVAL 30 DAY), clock
    FROM clocks
    UNION ALL
    SELECT 'cluster_metadata', 'system', (SELECT count(*) FROM raw_cluster_metadata), clock
    FROM clocks
    UNION ALL
    SELECT 'table_metadata', 'system',
           (SELECT count(*) FROM raw_tables WHERE table_type = 'BASE TABLE'), clock
    FROM clocks
)
SELECT table_name, source_group, row_count, if(row_count > 0, clock, NULL) AS ingestion_ts
FROM extracts
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY row_count > 0 DESC, clock DESC) = 1
