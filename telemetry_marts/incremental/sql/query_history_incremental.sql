SELECT DISTINCT query_id, start_time::DATE AS start_date, start_time, duration_ms, warehouse_id,
       CASE WHEN end_time < TIMESTAMPTZ '2024-02-01 00:00:00+00'
                THEN TIMESTAMPTZ '2024-02-01 00:00:00+00'
            WHEN end_time < TIMESTAMPTZ '2024-02-02 00:00:00+00'
                THEN TIMESTAMPTZ '2024-02-02 00:00:00+00'
            ELSE TIMESTAMPTZ '2024-02-03 00:00:00+00' END AS ingestion_ts
FROM raw_query_history
WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
