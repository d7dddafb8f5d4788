WITH monitor_clusters AS ${bronze_monitor_clusters},
defined_runs AS ${runs_with_definitions},
statements AS (
    SELECT * FROM raw_query_history WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
),
base_tables AS (
    SELECT * FROM raw_tables WHERE table_type = 'BASE TABLE'
)
SELECT (SELECT sum(startup_success) / sum(startup_attempts)
        FROM raw_clusters JOIN monitor_clusters USING (cluster_id)) AS cluster_startup_success_rate,
       (SELECT count(*) FROM defined_runs) AS total_runs,
       (SELECT count(*) FROM defined_runs WHERE result_state = 'FAILED') AS failed_runs,
       (SELECT count(*) FROM raw_dlt_definitions WHERE state = 'ACTIVE') AS active_dlt_pipelines,
       (SELECT count(*) FROM base_tables) AS table_count,
       (SELECT count(*) FROM base_tables
        WHERE last_access_time < TIMESTAMPTZ '2024-01-27 00:00:00+00') AS stale_table_count,
       count(*) AS query_count,
       count(*) FILTER (duration_ms > 30000) AS slow_query_count,
       avg(duration_ms) AS avg_query_ms
FROM statements
