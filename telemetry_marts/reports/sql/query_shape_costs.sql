SELECT shape,
       count(*) AS query_count,
       count(*) FILTER (duration_ms > 30000) AS slow_query_count,
       sum(duration_ms)::BIGINT AS total_ms,
       sum(data_scanned_bytes)::BIGINT AS scanned_bytes,
       min(query_id) AS example_query_id
FROM ${statements_with_shapes}
GROUP BY ALL
