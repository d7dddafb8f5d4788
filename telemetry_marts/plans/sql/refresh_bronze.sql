WITH statements AS (
    SELECT * FROM raw_query_history WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
),
base_tables AS (
    SELECT * FROM raw_tables WHERE table_type = 'BASE TABLE'
),
recent_log AS (
    SELECT category, resource_id,
           coalesce(try_cast(properties_s AS JSON) ->> '$.ClusterId', '') AS cluster_id,
           coalesce(try_cast(properties_s AS JSON) ->> '$.storage_account_name', '') AS account
    FROM raw_diagnostics
    WHERE time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
),
bronze AS (
    SELECT 'clusters' AS table_name, 'api' AS source_group, count(*) AS row_count FROM raw_clusters
    UNION ALL SELECT 'job_runs', 'api', count(*) FROM raw_job_runs
    UNION ALL SELECT 'pipelines', 'api', count(*) FROM raw_jobs
    UNION ALL SELECT 'dlt_pipelines', 'api', count(*) FROM raw_dlt_definitions
    UNION ALL SELECT 'sql_warehouses', 'api', count(*) FROM raw_warehouses
    UNION ALL SELECT 'sql_query_history', 'system', count(*) FROM statements
    UNION ALL SELECT 'job_history', 'system', count(*) FROM raw_job_history
              WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
    UNION ALL SELECT 'cluster_metadata', 'system', count(*) FROM raw_cluster_metadata
    UNION ALL SELECT 'table_metadata', 'system', count(*) FROM base_tables
    UNION ALL SELECT 'monitor_clusters', 'log', count(DISTINCT [cluster_id, resource_id])
              FROM recent_log WHERE category = 'Clusters'
    UNION ALL SELECT 'monitor_storage', 'log', count(DISTINCT [account, resource_id])
              FROM recent_log WHERE category = 'Storage'
    UNION ALL SELECT 'monitor_workspace', 'log', count(DISTINCT [resource_id])
              FROM recent_log WHERE category = 'Workspace'
)
SELECT *, if(row_count = 0, 'skipped', 'written') AS status FROM bronze
