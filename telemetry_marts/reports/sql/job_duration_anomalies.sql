WITH runs AS (
    SELECT DISTINCT * FROM raw_job_history
),
with_median AS (
    SELECT job_id, run_id, duration_ms, median(duration_ms) OVER (PARTITION BY job_id) AS median_ms
    FROM runs
    WHERE result_state = 'SUCCESS' AND duration_ms > 0
    QUALIFY count(*) OVER (PARTITION BY job_id) >= 10
),
with_spread AS (
    SELECT *, median(abs(duration_ms - median_ms)) OVER (PARTITION BY job_id) AS mad_ms
    FROM with_median
)
SELECT *, (duration_ms - median_ms) / nullif(mad_ms, 0) AS score
FROM with_spread
WHERE duration_ms - median_ms > 5 * mad_ms
