WITH statements AS (
    SELECT DISTINCT * FROM raw_query_history WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
),
used AS (
    SELECT warehouse_id,
           count(*) AS statement_count,
           count(*) FILTER (duration_ms > 30000) AS slow_count,
           count(error_message) AS failed_count,
           list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS durations
    FROM statements
    GROUP BY ALL
)
SELECT coalesce(warehouse_id, id) AS warehouse_id, name, cluster_size,
       coalesce(statement_count, 0) AS query_count,
       coalesce(slow_count, 0) AS slow_query_count,
       coalesce(failed_count, 0) AS failed_queries,
       list_avg(durations) AS avg_query_ms,
       durations[ceil(0.5 * len(durations))::BIGINT] AS p50_ms,
       durations[ceil(0.95 * len(durations))::BIGINT] AS p95_ms
FROM used FULL JOIN raw_warehouses ON warehouse_id = id
