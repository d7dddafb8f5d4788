SELECT *, TIMESTAMPTZ '2024-02-03 00:00:00+00' AS ingestion_ts,
       duration_ms AS execution_time_ms, if(duration_ms > 30000, 1, 0) AS is_slow_query
FROM raw_query_history
WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
