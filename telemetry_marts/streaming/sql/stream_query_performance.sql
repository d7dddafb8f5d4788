WITH statements AS (
    SELECT DISTINCT * FROM raw_query_history
)
SELECT warehouse_id, date_trunc('hour', start_time) AS hour_start, name,
       count(*) AS query_count,
       count(*) FILTER (duration_ms > 30000) AS slow_query_count,
       avg(duration_ms) AS avg_query_ms
FROM statements LEFT JOIN raw_warehouses ON warehouse_id = id
WHERE start_time IS NOT NULL
GROUP BY ALL
