SELECT resource_id,
       count(*) AS uptime_checks,
       count(*) FILTER (down) AS downtime_events,
       downtime_events / uptime_checks / 0.01 AS budget_used,
       count(*) FILTER (down AND last_day) / nullif(count(*) FILTER (last_day), 0) / 0.01
           AS burn_rate,
       CASE WHEN budget_used > 1 THEN 'exhausted'
            WHEN burn_rate > 1 THEN 'burning'
            ELSE 'healthy' END AS status
FROM (
    SELECT resource_id, status_s = 'Unavailable' AS down,
           time_generated >= TIMESTAMPTZ '2024-02-02 00:00:00+00' AS last_day
    FROM raw_diagnostics
    WHERE category = 'Workspace'
      AND time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
      AND time_generated < TIMESTAMPTZ '2024-02-03 00:00:00+00'
)
GROUP BY resource_id
