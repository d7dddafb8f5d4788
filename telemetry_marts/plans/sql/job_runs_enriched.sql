SELECT run_id, state.result_state,
       try(nullif(end_time, 0) - nullif(start_time, 0)) AS duration_ms,
       duration_ms / 60000 AS duration_minutes,
       if(state.result_state = 'FAILED', 1, 0) AS is_failed
FROM raw_job_runs
