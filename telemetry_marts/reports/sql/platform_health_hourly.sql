WITH hours AS (
    SELECT TIMESTAMPTZ '2024-01-04 00:00:00+00' + to_hours(unnest(range(720))) AS hour_start
),
runs AS (
    SELECT date_trunc('hour', start_time) AS hour_start,
           count(*) AS total_runs, count(*) FILTER (result_state = 'FAILED') AS failed_runs
    FROM (SELECT DISTINCT * FROM raw_job_history)
    GROUP BY ALL
),
statements AS (
    SELECT date_trunc('hour', start_time) AS hour_start,
           count(*) AS query_count,
           count(*) FILTER (duration_ms > 30000) AS slow_query_count,
           count(error_message) AS failed_queries
    FROM (SELECT DISTINCT * FROM raw_query_history)
    GROUP BY ALL
),
logged AS (
    SELECT date_trunc('hour', time_generated) AS hour_start,
           count(*) FILTER (category = 'Clusters' AND status_s = 'Failed') AS startup_failures,
           count(*) FILTER (category = 'Storage' AND status_s = 'Failed') AS connectivity_errors,
           count(*) FILTER (category = 'Workspace' AND status_s = 'Unavailable') AS downtime_events
    FROM raw_diagnostics
    GROUP BY ALL
),
timeline AS (
    SELECT * FROM hours
    LEFT JOIN runs USING (hour_start)
    LEFT JOIN statements USING (hour_start)
    LEFT JOIN logged USING (hour_start)
)
SELECT hour_start, coalesce(COLUMNS(* EXCLUDE (hour_start)), 0)
FROM timeline
