WITH runs AS (
    SELECT DISTINCT * FROM raw_job_history
),
successes AS (
    SELECT * FROM runs WHERE result_state = 'SUCCESS' AND duration_ms > 0
),
usual AS (
    SELECT job_id, quantile_disc(duration_ms, 0.95) AS job_ms
    FROM successes
    GROUP BY job_id
    HAVING count(*) >= 5
)
SELECT job_id, run_id, start_time,
       (epoch_us(TIMESTAMP '2024-02-03') - epoch_us(start_time)) / 60e6 AS elapsed_minutes,
       coalesce(job_ms, platform_ms) / 60000 AS usual_minutes,
       CASE WHEN job_ms > 0 THEN 'job' WHEN platform_ms > 0 THEN 'platform' ELSE 'none' END AS basis
FROM runs LEFT JOIN usual USING (job_id),
     (SELECT quantile_disc(duration_ms, 0.95) AS platform_ms FROM successes)
WHERE end_time IS NULL AND result_state IS NULL
  AND (elapsed_minutes <= 2 * usual_minutes) IS NOT TRUE
