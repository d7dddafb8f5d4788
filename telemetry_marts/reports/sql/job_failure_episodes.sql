WITH runs AS (
    SELECT DISTINCT * FROM raw_job_history
),
numbered AS (
    SELECT *, result_state = 'FAILED' AS failed,
           count(*) FILTER (result_state = 'SUCCESS')
               OVER (PARTITION BY job_id ORDER BY start_time DESC, run_id DESC) AS successes_left
    FROM runs
    WHERE start_time IS NOT NULL AND result_state IN ('SUCCESS', 'FAILED')
),
episodes AS (
    SELECT job_id,
           first(run_id ORDER BY start_time, run_id) AS first_run_id,
           count(*) FILTER (failed) AS failed_runs,
           min(start_time) FILTER (failed) AS first_failed_at,
           max(start_time) FILTER (failed) AS last_failed_at,
           max(start_time) FILTER (NOT failed) AS recovered_at
    FROM numbered
    GROUP BY job_id, successes_left
)
SELECT *, (epoch_us(recovered_at) - epoch_us(first_failed_at)) / 60e6 AS minutes_to_recover
FROM episodes
WHERE failed_runs > 0
