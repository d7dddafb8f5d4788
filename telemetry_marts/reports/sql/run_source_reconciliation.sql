WITH listed AS (
    SELECT run_id, max(state.result_state) AS listing_result,
           max(try(nullif(end_time, 0) - nullif(start_time, 0))) AS listing_duration_ms
    FROM raw_job_runs
    GROUP BY ALL
),
history AS (
    SELECT run_id, max(result_state) AS history_result, max(duration_ms) AS history_duration_ms
    FROM raw_job_history
    GROUP BY ALL
)
SELECT coalesce(listed.run_id, history.run_id) AS run_id,
       CASE WHEN history.run_id IS NULL THEN 'listing_only'
            WHEN listed.run_id IS NULL THEN 'history_only'
            WHEN listing_result IS DISTINCT FROM history_result THEN 'result_differs'
            WHEN listing_duration_ms IS DISTINCT FROM history_duration_ms THEN 'duration_differs'
       END AS finding,
       listing_result, history_result, listing_duration_ms, history_duration_ms
FROM listed FULL JOIN history ON listed.run_id = history.run_id
WHERE finding IS NOT NULL
