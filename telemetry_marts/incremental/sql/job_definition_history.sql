WITH lines AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM raw_listing_lines
),
entries AS (
    SELECT line_id, polled_at,
           if(json_type(doc, '$.job_id') LIKE '%BIGINT', try_cast(doc ->> '$.job_id' AS BIGINT), NULL)
               AS job_id,
           doc ->> '$.settings.name' AS name,
           doc ->> '$.settings.schedule.cron' AS cron,
           doc ->> '$.settings.schedule.pause_status' AS pause_status,
           if(json_type(doc, '$.settings.max_concurrent_runs') LIKE '%BIGINT',
              try_cast(doc ->> '$.settings.max_concurrent_runs' AS BIGINT), NULL)
               AS max_concurrent_runs,
           if(json_type(doc, '$.settings.timeout_seconds') LIKE '%BIGINT',
              try_cast(doc ->> '$.settings.timeout_seconds' AS BIGINT), NULL) AS timeout_seconds
    FROM lines
    WHERE listing = 'jobs' AND job_id IS NOT NULL
),
polls AS (
    SELECT *, json_array(name, cron, pause_status, max_concurrent_runs, timeout_seconds) AS tracked
    FROM entries
    QUALIFY line_id = max(line_id) OVER (PARTITION BY job_id, polled_at)
),
changes AS (
    SELECT * FROM polls
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY job_id ORDER BY polled_at)
)
SELECT job_id,
       (row_number() OVER job)::INTEGER AS version_no,
       polled_at AS valid_from,
       lead(polled_at) OVER job AS valid_to,
       name, cron, pause_status, max_concurrent_runs, timeout_seconds
FROM changes
WINDOW job AS (PARTITION BY job_id ORDER BY polled_at)
