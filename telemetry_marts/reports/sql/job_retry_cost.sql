WITH runs AS (
    SELECT *, attempt_number > 0 AS is_retry,
           coalesce(try(nullif(end_time, 0) - nullif(start_time, 0)), 0) AS ms
    FROM raw_job_runs
)
SELECT job_id,
       count(*) AS total_runs,
       count(*) FILTER (is_retry) AS retry_runs,
       count(*) FILTER (is_retry AND state.result_state = 'SUCCESS') AS successful_retries,
       max(attempt_number) AS max_attempt,
       sum(ms) FILTER (is_retry) / 60000 AS retry_minutes,
       sum(ms) FILTER (is_retry) / nullif(sum(ms), 0) AS retry_time_share
FROM runs
GROUP BY job_id
HAVING retry_runs > 0
