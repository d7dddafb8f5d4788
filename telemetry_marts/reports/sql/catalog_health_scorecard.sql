WITH statements AS (
    SELECT DISTINCT * FROM raw_query_history WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
),
stock AS ${gold_data_product_metrics},
used AS (
    SELECT catalog_name, count(*) AS query_count, count(error_message) AS failed_queries,
           count(DISTINCT nullif(lower(trim(user_email, ' ')), '')) AS user_count,
           count(*) FILTER (duration_ms > 30000) / count(*) AS slow_query_share
    FROM statements
    GROUP BY ALL
)
SELECT catalog_name,
       coalesce(table_count, 0) AS table_count,
       coalesce(stale_table_count, 0) AS stale_table_count,
       coalesce(query_count, 0) AS query_count,
       coalesce(failed_queries, 0) AS failed_queries,
       coalesce(user_count, 0) AS user_count,
       slow_query_share
FROM stock FULL JOIN used USING (catalog_name)
