SELECT coalesce(payload ->> '$.operation', '') AS operation,
       coalesce(payload ->> '$.reason', '') AS reason,
       count(*) AS failures,
       count(DISTINCT nullif(payload ->> '$.ClusterId', '')) AS affected_clusters,
       count(DISTINCT resource_id) AS affected_workspaces,
       min(time_generated) AS first_seen,
       max(time_generated) AS last_seen
FROM (SELECT *, try_cast(properties_s AS JSON) AS payload FROM raw_diagnostics)
WHERE category = 'Clusters' AND status_s = 'Failed'
  AND time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
GROUP BY ALL
