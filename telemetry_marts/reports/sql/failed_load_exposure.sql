WITH statements AS ${statements_with_tables},
loads AS (
    SELECT target AS table_name, end_time, error_message IS NOT NULL AS failed,
           row_number() OVER (PARTITION BY target ORDER BY end_time, error_message IS NULL) AS place
    FROM statements
    WHERE target <> '' AND end_time IS NOT NULL
),
reads AS (
    SELECT query_id, start_time, target, unnest(sources) AS table_name,
           nullif(lower(trim(user_email, ' ')), '') AS reader
    FROM statements
    WHERE error_message IS NULL
),
exposed AS (
    SELECT table_name, query_id, reader
    FROM reads JOIN loads USING (table_name)
    WHERE table_name <> target AND end_time <= start_time
    GROUP BY ALL
    HAVING arg_max(failed, place)
),
troubled AS (
    SELECT table_name, count(*) FILTER (failed) AS failed_loads, arg_max(failed, place) AS still_failed
    FROM loads
    GROUP BY ALL
    HAVING failed_loads > 0
)
SELECT table_name, failed_loads, still_failed,
       count(query_id) AS exposed_reads, count(DISTINCT reader) AS exposed_users
FROM troubled LEFT JOIN exposed USING (table_name)
GROUP BY ALL
