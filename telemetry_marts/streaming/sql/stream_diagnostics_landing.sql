SELECT DISTINCT time_generated::DATE AS event_date, * EXCLUDE (time_received)
FROM raw_diagnostics
WHERE time_generated IS NOT NULL
