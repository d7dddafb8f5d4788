WITH failures AS (
    SELECT job_id, run_id, start_time, error_message
    FROM raw_job_history
    WHERE result_state = 'FAILED'
    UNION BY NAME
    SELECT query_id, start_time, error_message
    FROM raw_query_history
    WHERE error_message IS NOT NULL
),
headlines AS (
    SELECT *, lower(split_part(coalesce(error_message, ''), chr(10), 1)) AS headline,
           regexp_replace(regexp_replace(headline, '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g')
               AS masked
    FROM failures
)
SELECT trim(regexp_replace(masked, '[[:space:]]+', ' ', 'g'), ' ') AS signature,
       count(run_id) AS failed_runs,
       count(query_id) AS failed_queries,
       count(DISTINCT job_id) AS affected_jobs,
       min(start_time) AS first_seen,
       max(start_time) AS last_seen
FROM headlines
GROUP BY ALL
