SELECT resource_id,
       count(*) AS uptime_checks,
       count(*) FILTER (status_s = 'Unavailable') AS downtime_events,
       max(time_generated) AS last_check
FROM raw_diagnostics
WHERE category = 'Workspace' AND time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
GROUP BY ALL
