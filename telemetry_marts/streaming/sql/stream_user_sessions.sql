WITH statements AS (
    SELECT DISTINCT *, lower(trim(user_email, ' ')) AS person
    FROM raw_query_history
    WHERE start_time IS NOT NULL AND person <> ''
),
paused AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY person ORDER BY start_time) AS pause
    FROM statements
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY person ORDER BY start_time) AS session_no
    FROM paused
)
SELECT person AS user_email,
       min(start_time) AS first_start,
       max(start_time) AS last_start,
       count(*) AS query_count,
       count(*) FILTER (duration_ms > 30000) AS slow_query_count,
       count(error_message) AS failed_queries
FROM numbered
GROUP BY person, session_no
