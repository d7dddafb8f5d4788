WITH runs AS (
    SELECT DISTINCT * FROM raw_job_history
),
points AS (
    SELECT job_id, start_time, duration_ms / 60000 AS minutes,
           (epoch_us(start_time) - epoch_us(TIMESTAMPTZ '2024-02-03 00:00:00+00')) / 86400e6 AS days
    FROM runs
    WHERE result_state = 'SUCCESS' AND duration_ms > 0 AND start_time IS NOT NULL
)
SELECT job_id,
       count(*) AS run_count,
       regr_slope(minutes, days) AS minutes_per_day,
       regr_intercept(minutes, days) AS minutes_at_clock
FROM points
GROUP BY job_id
HAVING count(DISTINCT start_time::DATE) >= 5
