WITH runs AS (
    SELECT DISTINCT * FROM raw_job_history
),
daily AS (
    SELECT job_id, start_time::DATE AS run_date,
           count(*) AS total_runs, count(*) FILTER (result_state = 'FAILED') AS failed_runs
    FROM runs
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
SELECT today.job_id, today.run_date, today.total_runs, today.failed_runs,
       sum(past.total_runs)::BIGINT AS runs_7d,
       sum(past.failed_runs)::BIGINT AS failed_7d,
       sum(past.failed_runs) / sum(past.total_runs) AS failure_rate_7d
FROM daily today
JOIN daily past
    ON past.job_id = today.job_id AND past.run_date BETWEEN today.run_date - 6 AND today.run_date
GROUP BY ALL
