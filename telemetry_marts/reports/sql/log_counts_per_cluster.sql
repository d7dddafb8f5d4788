SELECT coalesce(try_cast(properties_s AS JSON) ->> '$.ClusterId', '') AS cluster_id,
       count(*) AS attempts, count(*) FILTER (status_s = 'Failed') AS failures
FROM raw_diagnostics
WHERE category = 'Clusters' AND time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
GROUP BY ALL
