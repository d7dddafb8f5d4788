SELECT run_id, start_time,
       if(start_time BETWEEN -9223372036854 AND 9223372036854, epoch_ms(start_time), NULL)::TIMESTAMPTZ
           AS started_at
FROM raw_job_runs
