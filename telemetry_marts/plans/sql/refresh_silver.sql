WITH monitor_clusters AS ${bronze_monitor_clusters},
defined_runs AS ${runs_with_definitions},
statements AS (
    SELECT * FROM raw_query_history WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
),
base_tables AS (
    SELECT * FROM raw_tables WHERE table_type = 'BASE TABLE'
)
SELECT 'infra_health' AS table_name, count(*) AS row_count,
       count(*) FILTER (state = 'ERROR') AS flagged_rows
FROM raw_clusters LEFT JOIN monitor_clusters USING (cluster_id)
UNION ALL
SELECT 'pipeline_health', count(*), count(*) FILTER (result_state = 'FAILED') FROM defined_runs
UNION ALL
SELECT 'dlt_health', count(*), count(*) FILTER (state = 'ACTIVE') FROM raw_dlt_definitions
UNION ALL
SELECT 'query_history', count(*), count(*) FILTER (duration_ms > 30000) FROM statements
UNION ALL
SELECT 'table_accessibility', count(*),
       count(*) FILTER (last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00')
FROM base_tables
