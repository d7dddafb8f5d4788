SELECT coalesce(try_cast(properties_s AS JSON) ->> '$.ClusterId', '') AS cluster_id,
       resource_id,
       count(*) AS startup_attempts,
       count(*) FILTER (status_s = 'Succeeded') AS startup_success,
       count(*) FILTER (status_s = 'Failed') AS startup_failures,
       max(time_generated) AS last_attempt
FROM raw_diagnostics
WHERE category = 'Clusters' AND time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
GROUP BY ALL
