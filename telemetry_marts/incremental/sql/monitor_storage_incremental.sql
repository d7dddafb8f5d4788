SELECT time_generated::DATE AS event_date,
       coalesce(try_cast(properties_s AS JSON) ->> '$.storage_account_name', '') AS storage_account,
       resource_id,
       count(*) AS connectivity_attempts,
       count(*) FILTER (status_s = 'Failed') AS connectivity_errors,
       max(time_generated) AS last_check
FROM raw_diagnostics
WHERE category = 'Storage' AND time_generated IS NOT NULL
GROUP BY ALL
