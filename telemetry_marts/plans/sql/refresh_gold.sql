WITH monitor_clusters AS ${bronze_monitor_clusters},
defined_runs AS ${runs_with_definitions},
statements AS (
    SELECT * FROM raw_query_history WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
),
base_tables AS (
    SELECT * FROM raw_tables WHERE table_type = 'BASE TABLE'
)
SELECT 'infra_metrics' AS table_name, 1::BIGINT AS row_count,
       sum(startup_failures)::BIGINT AS headline
FROM raw_clusters JOIN monitor_clusters USING (cluster_id)
UNION ALL
SELECT 'pipeline_metrics', count(DISTINCT (job_id, name)),
       sum(if(result_state = 'FAILED', 1, 0))::BIGINT
FROM defined_runs
UNION ALL
SELECT 'dlt_metrics', count(DISTINCT (pipeline_id, name)), sum(if(state = 'ACTIVE', 1, 0))::BIGINT
FROM raw_dlt_definitions
UNION ALL
SELECT 'data_product_metrics', count(DISTINCT catalog_name),
       sum(if(last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00', 1, 0))::BIGINT
FROM base_tables
UNION ALL
SELECT 'query_performance_metrics', 1, sum(if(duration_ms > 30000, 1, 0))::BIGINT FROM statements
