WITH polled_runs AS ${polled_runs},
versions AS (
    SELECT * FROM polled_runs
    UNION ALL BY NAME
    SELECT run_id, job_id, start_time, end_time, state.result_state, state.life_cycle_state
    FROM raw_job_runs
)
SELECT run_id, job_id, result_state, life_cycle_state, duration_ms, polled_at
FROM (SELECT *, try(nullif(end_time, 0) - nullif(start_time, 0)) AS duration_ms FROM versions)
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY polled_at DESC NULLS LAST, line_id DESC NULLS LAST, duration_ms DESC NULLS LAST,
             result_state DESC NULLS LAST, life_cycle_state DESC NULLS LAST, job_id DESC NULLS LAST
) = 1
