WITH defined_runs AS ${runs_with_definitions}
SELECT job_id, name AS job_name, job_state AS pipeline_state, result_state,
       count(*) OVER job AS total_runs,
       count(*) FILTER (result_state = 'FAILED') OVER job AS failed_runs,
       avg(minutes) OVER job AS avg_duration_minutes
FROM defined_runs
WINDOW job AS (PARTITION BY job_id)
