SELECT avg(duration_ms) AS avg_query_ms,
       sum(if(duration_ms > 30000, 1, 0))::BIGINT AS slow_query_count,
       count(*) AS query_count
FROM raw_query_history
WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
