WITH checks AS (
    SELECT DISTINCT resource_id, time_generated
    FROM raw_diagnostics
    WHERE category = 'Workspace' AND resource_id IS NOT NULL AND time_generated IS NOT NULL
),
pauses AS (
    SELECT resource_id, time_generated AS silent_since,
           lead(time_generated) OVER (PARTITION BY resource_id ORDER BY time_generated)
               AS resumed_at
    FROM checks
)
SELECT *,
       (epoch_us(coalesce(resumed_at, TIMESTAMPTZ '2024-02-03 00:00:00+00'))
        - epoch_us(silent_since)) / 3600e6 AS silent_hours
FROM pauses
WHERE silent_hours > 6
