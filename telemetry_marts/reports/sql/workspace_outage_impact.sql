WITH logged AS (
    SELECT DISTINCT * EXCLUDE (time_received)
    FROM raw_diagnostics
    WHERE resource_id IS NOT NULL AND time_generated IS NOT NULL
),
checks AS (
    SELECT resource_id, time_generated, count(*) FILTER (status_s = 'Unavailable') > 0 AS down
    FROM logged
    WHERE category = 'Workspace'
    GROUP BY ALL
),
followed AS (
    SELECT *, min(time_generated) FILTER (NOT down)
                  OVER (PARTITION BY resource_id ORDER BY time_generated DESC) AS outage_end
    FROM checks
),
outages AS (
    SELECT resource_id, outage_end, min(time_generated) AS outage_start, count(*) AS down_checks
    FROM followed
    WHERE down
    GROUP BY ALL
)
SELECT o.resource_id, outage_start, outage_end, down_checks,
       (epoch_us(outage_end) - epoch_us(outage_start)) / 60e6 AS outage_minutes,
       count(*) FILTER (category = 'Clusters') AS cluster_failures,
       count(*) FILTER (category = 'Storage') AS storage_failures
FROM outages o
LEFT JOIN logged e
    ON e.resource_id = o.resource_id AND status_s = 'Failed'
    AND time_generated >= outage_start AND time_generated < coalesce(outage_end, 'infinity')
GROUP BY ALL
