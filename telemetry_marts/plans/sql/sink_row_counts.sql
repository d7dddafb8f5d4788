WITH listings AS (
    SELECT 'clusters' AS table_name, 'api' AS source_group, count(*) AS row_count FROM raw_clusters
    UNION ALL SELECT 'job_runs', 'api', count(*) FROM raw_job_runs
    UNION ALL SELECT 'pipelines', 'api', count(*) FROM raw_jobs
    UNION ALL SELECT 'dlt_pipelines', 'api', count(*) FROM raw_dlt_definitions
    UNION ALL SELECT 'sql_warehouses', 'api', count(*) FROM raw_warehouses
)
SELECT *, if(row_count = 0, 'skipped', 'written') AS status FROM listings
