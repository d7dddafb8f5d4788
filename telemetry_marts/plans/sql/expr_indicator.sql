SELECT query_id, duration_ms, if(duration_ms > 30000, 1, 0) AS is_slow_query FROM raw_query_history
