WITH days AS (
    SELECT job_id, start_time::DATE AS day, result_state = 'FAILED' AS failed, count(*) AS runs
    FROM (SELECT DISTINCT * FROM raw_job_history)
    WHERE start_time IS NOT NULL AND result_state IN ('SUCCESS', 'FAILED')
    GROUP BY ALL
),
cells AS (
    SELECT job_id, shift_date, day >= shift_date AS since, failed, sum(runs)::BIGINT AS n
    FROM days JOIN (SELECT DISTINCT job_id, day AS shift_date FROM days) USING (job_id)
    GROUP BY ALL
),
compared AS (
    SELECT *,
           sum(n) OVER (PARTITION BY job_id, shift_date, since)
               * sum(n) OVER (PARTITION BY job_id, shift_date, failed)
               / sum(n) OVER (PARTITION BY job_id, shift_date) AS without_shift
    FROM cells
)
SELECT job_id, shift_date,
       (sum(n) FILTER (NOT since))::BIGINT AS runs_before,
       (sum(n) FILTER (since))::BIGINT AS runs_since,
       sum(if(failed AND NOT since, n, 0)) / runs_before AS failure_rate_before,
       sum(if(failed AND since, n, 0)) / runs_since AS failure_rate_since,
       round(sum(n * ln(n / without_shift)), 6) AS score,
       score >= 6 AS significant
FROM compared
GROUP BY job_id, shift_date
HAVING score > 0
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY score DESC, shift_date) = 1
