WITH windowed AS (
    SELECT coalesce(try_cast(properties_s AS JSON) ->> '$.storage_account_name', '')
               AS storage_account,
           time_bucket(INTERVAL 5 MINUTE, time_generated) - to_minutes(unnest([0, 5]))
               AS window_start,
           status_s
    FROM raw_diagnostics
    WHERE category = 'Storage' AND time_generated IS NOT NULL
)
SELECT storage_account, window_start,
       count(*) AS connectivity_attempts,
       count(*) FILTER (status_s = 'Failed') AS connectivity_errors
FROM windowed
WHERE storage_account <> ''
GROUP BY ALL
HAVING connectivity_errors >= 3 AND 2 * connectivity_errors >= connectivity_attempts
