WITH snapshots AS (
    SELECT DATE '2024-01-21' + unnest(range(14))::INTEGER AS snapshot_date
)
SELECT snapshot_date,
       avg(duration_ms) AS avg_query_ms,
       if(count(query_id) = 0, NULL, count(*) FILTER (duration_ms > 30000)) AS slow_query_count,
       count(query_id) AS query_count
FROM snapshots
LEFT JOIN raw_query_history
    ON start_time::DATE >= snapshot_date - 30 AND start_time::DATE < snapshot_date
GROUP BY snapshot_date
