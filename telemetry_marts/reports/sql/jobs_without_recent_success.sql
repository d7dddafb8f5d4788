WITH runs AS (
    SELECT DISTINCT *, start_time >= TIMESTAMPTZ '2024-01-27 00:00:00+00' AS is_recent
    FROM raw_job_history
    WHERE start_time IS NOT NULL
),
jobs AS (
    SELECT job_id, max(settings.name) AS name FROM raw_jobs GROUP BY ALL
)
SELECT job_id, name,
       CASE WHEN count(run_id) = 0 THEN 'never_ran'
            WHEN count(*) FILTER (is_recent) = 0 THEN 'not_running'
            ELSE 'not_succeeding' END AS reason,
       count(*) FILTER (is_recent) AS recent_runs,
       max(start_time) AS last_run_at,
       max(start_time) FILTER (result_state = 'SUCCESS') AS last_success_at
FROM jobs LEFT JOIN runs USING (job_id)
GROUP BY job_id, name
HAVING count(*) FILTER (is_recent AND result_state = 'SUCCESS') = 0
