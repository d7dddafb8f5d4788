SELECT r.job_id, settings.name, if(j.job_id IS NULL, NULL, 'ACTIVE') AS job_state,
       state.result_state, try(nullif(end_time, 0) - nullif(start_time, 0)) / 60000 AS minutes
FROM raw_job_runs r LEFT JOIN raw_jobs j ON r.job_id = j.job_id
