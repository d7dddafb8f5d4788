SELECT *, TIMESTAMPTZ '2024-02-03 00:00:00+00' AS ingestion_ts
FROM raw_job_history
WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
