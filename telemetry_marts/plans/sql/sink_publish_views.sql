WITH monitor_clusters AS ${bronze_monitor_clusters}
SELECT 'infra_health_view' AS view_name, count(*) AS row_count
FROM raw_clusters LEFT JOIN monitor_clusters USING (cluster_id)
UNION ALL
SELECT 'pipeline_health_view', count(*) FROM raw_job_runs LEFT JOIN raw_jobs USING (job_id)
UNION ALL
SELECT 'data_product_health_view', count(*) FROM raw_tables WHERE table_type = 'BASE TABLE'
