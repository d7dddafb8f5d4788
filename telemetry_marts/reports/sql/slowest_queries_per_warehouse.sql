WITH statements AS (
    SELECT DISTINCT * FROM raw_query_history WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
)
SELECT warehouse_id,
       (row_number() OVER (PARTITION BY warehouse_id ORDER BY duration_ms DESC, query_id))::INTEGER
           AS slow_rank,
       query_id, duration_ms, start_time, user_email, query_text
FROM statements
WHERE duration_ms > 30000
QUALIFY slow_rank <= 10
