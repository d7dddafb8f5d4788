SELECT resource_id,
       time_generated::DATE AS event_date,
       count(*) AS uptime_checks,
       count(*) FILTER (status_s = 'Unavailable') AS downtime_events,
       count(*) FILTER (status_s IS DISTINCT FROM 'Unavailable') / count(*) AS availability,
       max(time_generated) AS last_check
FROM raw_diagnostics
WHERE category = 'Workspace' AND time_generated IS NOT NULL
GROUP BY ALL
