WITH events (feed, event_date) AS (
    SELECT 'raw_diagnostics', time_generated::DATE FROM raw_diagnostics
    UNION ALL SELECT 'raw_job_history', start_time::DATE FROM raw_job_history
    UNION ALL SELECT 'raw_query_history', start_time::DATE FROM raw_query_history
),
calendar AS (
    SELECT unnest(['raw_diagnostics', 'raw_job_history', 'raw_query_history']) AS feed,
           DATE '2024-01-04' + range::INTEGER AS event_date
    FROM range(-14, 30)
),
volumes AS (
    SELECT feed, event_date, count(events.feed) AS row_count
    FROM calendar LEFT JOIN events USING (feed, event_date)
    GROUP BY ALL
)
SELECT *, median(nullif(row_count, 0)) OVER earlier_like_days AS usual_rows,
       CASE WHEN row_count = 0 THEN 'empty'
            WHEN usual_rows IS NULL THEN 'new'
            WHEN row_count * 2 < usual_rows THEN 'low'
            WHEN row_count > usual_rows * 2 THEN 'high'
            ELSE 'normal' END AS verdict
FROM volumes
WINDOW earlier_like_days AS (
    PARTITION BY feed, isodow(event_date) >= 6
    ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY event_date >= DATE '2024-01-04'
