SELECT job_id, settings.name, 'ACTIVE' AS state, to_json(settings.schedule)::VARCHAR AS schedule,
       settings.max_concurrent_runs, settings.timeout_seconds,
       TIMESTAMPTZ '2024-02-03 00:00:00+00' AS ingestion_ts
FROM raw_jobs
