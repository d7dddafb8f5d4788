SELECT run_id, duration_ms,
       duration_ms / 60000 AS duration_minutes, duration_ms / 3600000 AS duration_hours
FROM raw_job_history
