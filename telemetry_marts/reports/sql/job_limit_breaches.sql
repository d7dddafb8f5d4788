WITH runs AS (
    SELECT DISTINCT * FROM raw_job_history
),
limits AS (
    SELECT job_id, max(settings.timeout_seconds) AS timeout_seconds,
           max(settings.max_concurrent_runs) AS max_concurrent_runs
    FROM raw_jobs
    GROUP BY ALL
),
changes AS (
    SELECT job_id, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS change
    FROM runs
    WHERE end_time > start_time
),
levels AS (
    SELECT job_id, sum(change) OVER (PARTITION BY job_id ORDER BY instant) AS active FROM changes
),
peaks AS (
    SELECT job_id, max(active)::BIGINT AS peak FROM levels GROUP BY ALL
)
SELECT job_id, timeout_seconds, max_concurrent_runs,
       count(*) AS total_runs,
       count(*) FILTER (timeout_seconds > 0 AND duration_ms >= timeout_seconds::HUGEINT * 1000)
           AS runs_over_timeout,
       coalesce(peak, 0) AS peak_concurrent_runs,
       (coalesce(peak, 0) > max_concurrent_runs) IS TRUE AS over_concurrency
FROM runs JOIN limits USING (job_id) LEFT JOIN peaks USING (job_id)
GROUP BY ALL
