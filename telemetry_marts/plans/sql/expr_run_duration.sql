SELECT run_id, start_time, end_time,
       try(nullif(end_time, 0) - nullif(start_time, 0)) AS duration_ms
FROM raw_job_runs
