SELECT run_id, job_id, run_name, state.result_state, state.life_cycle_state, state.state_message,
       if(start_time BETWEEN -9223372036854 AND 9223372036854, epoch_ms(start_time), NULL)::TIMESTAMPTZ
           AS start_time,
       if(end_time BETWEEN -9223372036854 AND 9223372036854, epoch_ms(end_time), NULL)::TIMESTAMPTZ
           AS end_time,
       try(nullif(end_time, 0) - nullif(start_time, 0)) AS duration_ms,
       "trigger" AS trigger_type, run_type, attempt_number,
       TIMESTAMPTZ '2024-02-03 00:00:00+00' AS ingestion_ts
FROM raw_job_runs
