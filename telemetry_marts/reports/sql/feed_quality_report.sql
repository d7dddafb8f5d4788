WITH counts AS (
    SELECT 'raw_job_runs' AS feed, count(*) AS total_rows,
           count(*) - count(DISTINCT run_id) AS repeated_key,
           count(job_id) FILTER (job_id NOT IN (SELECT job_id FROM raw_jobs)) AS unknown_job,
           count(*) FILTER ((abs(start_time::HUGEINT) BETWEEN 1 AND 9223372036854) IS NOT TRUE)
               AS bad_start,
           count(*) FILTER (nullif(end_time, 0) < nullif(start_time, 0)) AS ends_before_start
    FROM raw_job_runs
    UNION ALL BY NAME
    SELECT 'raw_jobs' AS feed, count(*) AS total_rows,
           count(*) - count(DISTINCT job_id) AS repeated_key,
           count(*) FILTER (settings IS NULL) AS no_settings
    FROM raw_jobs
    UNION ALL BY NAME
    SELECT 'raw_query_history' AS feed, count(*) AS total_rows,
           count(*) - count(DISTINCT query_id) AS repeated_key,
           count(warehouse_id) FILTER (warehouse_id NOT IN (SELECT id FROM raw_warehouses))
               AS unknown_warehouse,
           count(*) FILTER (start_time IS NULL) AS bad_start
    FROM raw_query_history
    UNION ALL BY NAME
    SELECT 'raw_diagnostics' AS feed, count(*) AS total_rows,
           count(*) FILTER (time_generated IS NULL) AS no_time,
           count(*) FILTER (json_type(try_cast(properties_s AS JSON)) IS DISTINCT FROM 'OBJECT')
               AS bad_payload,
           count(*) FILTER (time_received > time_generated + INTERVAL 1 HOUR) AS late
    FROM raw_diagnostics
)
SELECT feed, check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed, total_rows)) INTO NAME check_name VALUE failed_rows)
