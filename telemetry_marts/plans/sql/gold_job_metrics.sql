WITH defined_runs AS ${runs_with_definitions}
SELECT job_id, name,
       count(*) AS total_runs,
       count(*) FILTER (result_state = 'SUCCESS') AS successful_runs,
       count(*) FILTER (result_state = 'FAILED') AS failed_runs,
       avg(minutes) AS avg_duration_minutes
FROM defined_runs
GROUP BY ALL
