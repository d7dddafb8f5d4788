WITH schedules AS (
    SELECT DISTINCT job_id, settings.schedule.cron, split(settings.schedule.cron, ' ') AS fields,
           ['MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT', 'SUN'] AS weekdays
    FROM raw_jobs
    WHERE settings.schedule.cron IS NOT NULL
      AND settings.schedule.pause_status IS DISTINCT FROM 'PAUSED'
),
judged AS (
    SELECT *,
           if(fields[6] = '?', 1, list_position(weekdays, left(fields[6], 3))) AS first_day,
           if(fields[6] = '?', 7, list_position(weekdays, right(fields[6], 3))) AS last_day,
           (first_day <= last_day) IS TRUE AND regexp_full_match(
               cron,
               '0 [0-5]?\d ([01]?\d|2[0-3])(,([01]?\d|2[0-3]))* (\* \* \?|\? \* \w{3}(-\w{3})?)'
           ) AS supported
    FROM schedules
),
days AS (
    SELECT TIMESTAMPTZ '2024-01-04 00:00:00+00' + to_days(unnest(range(30))::INTEGER) AS day
),
hours AS (
    SELECT *, unnest(split(fields[3], ',')) AS due_hour FROM judged WHERE supported
),
due AS (
    SELECT DISTINCT job_id, cron,
           day + to_hours(due_hour::INTEGER) + to_minutes(fields[2]::INTEGER) AS due_at
    FROM hours JOIN days ON isodow(day) BETWEEN first_day AND last_day
),
checked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM raw_job_history run
        WHERE run.job_id = due.job_id AND trigger_type = 'PERIODIC'
          AND start_time BETWEEN due_at AND due_at + INTERVAL 10 MINUTE
    ) AS missed
    FROM due
)
SELECT job_id, cron, supported,
       if(supported, count(due_at), NULL) AS due_runs,
       if(supported, count(*) FILTER (missed), NULL) AS missed_runs,
       max(due_at) FILTER (missed) AS last_missed_at
FROM judged LEFT JOIN checked USING (job_id, cron)
GROUP BY job_id, cron, supported
