WITH polls AS (
    SELECT DISTINCT job_id, polled_at, settings.name, settings.schedule.cron,
           settings.schedule.pause_status, settings.max_concurrent_runs, settings.timeout_seconds
    FROM raw_job_polls
),
starts AS (
    SELECT job_id, polled_at AS changed_at, row_number() OVER job = 1 AS is_first,
           concat_ws(
               ',',
               if(name IS DISTINCT FROM lag(name) OVER job, 'name', NULL),
               if(cron IS DISTINCT FROM lag(cron) OVER job, 'cron', NULL),
               if(pause_status IS DISTINCT FROM lag(pause_status) OVER job, 'pause_status', NULL),
               if(max_concurrent_runs IS DISTINCT FROM lag(max_concurrent_runs) OVER job,
                  'max_concurrent_runs', NULL),
               if(timeout_seconds IS DISTINCT FROM lag(timeout_seconds) OVER job,
                  'timeout_seconds', NULL)
           ) AS changed_fields
    FROM polls
    WINDOW job AS (PARTITION BY job_id ORDER BY polled_at)
    QUALIFY is_first OR changed_fields <> ''
),
versions AS (
    SELECT *, lead(changed_at, 1, 'infinity') OVER (PARTITION BY job_id ORDER BY changed_at) AS until
    FROM starts
),
figures AS (
    SELECT versions.job_id, changed_at, is_first, changed_fields,
           count(run_id) AS runs,
           count(*) FILTER (result_state = 'FAILED') / nullif(count(run_id), 0) AS failure_rate,
           avg(duration_ms) / 60000 AS avg_minutes
    FROM versions
    LEFT JOIN (SELECT DISTINCT * FROM raw_job_history) history
        ON history.job_id = versions.job_id AND start_time >= changed_at AND start_time < until
    GROUP BY ALL
)
SELECT job_id, changed_at, changed_fields,
       lag(runs) OVER job AS runs_before, runs AS runs_after,
       lag(failure_rate) OVER job AS failure_rate_before, failure_rate AS failure_rate_after,
       lag(avg_minutes) OVER job AS avg_minutes_before, avg_minutes AS avg_minutes_after
FROM figures
WINDOW job AS (PARTITION BY job_id ORDER BY changed_at)
QUALIFY NOT is_first
