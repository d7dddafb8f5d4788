WITH job_runs AS ${bronze_job_runs},
definitions AS ${bronze_job_definitions}
SELECT r.job_id, r.* EXCLUDE (job_id),
       duration_ms / 60000 AS duration_minutes,
       if(result_state = 'FAILED', 1, 0) AS is_failed,
       j.* EXCLUDE (job_id, ingestion_ts), j.ingestion_ts AS job_ingestion_ts
FROM job_runs r LEFT JOIN definitions j ON r.job_id = j.job_id
