WITH polled_runs AS ${polled_runs},
latest AS (
    SELECT * FROM polled_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY polled_at DESC, line_id DESC) = 1
)
SELECT job_id,
       count(*) AS total_runs,
       count(*) FILTER (result_state = 'SUCCESS') AS successful_runs,
       count(*) FILTER (result_state = 'FAILED') AS failed_runs,
       count(*) FILTER (result_state IS NULL) AS open_runs,
       avg(try(nullif(end_time, 0) - nullif(start_time, 0)) / 60000) AS avg_duration_minutes
FROM latest
GROUP BY ALL
