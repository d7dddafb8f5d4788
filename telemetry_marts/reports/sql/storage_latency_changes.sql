WITH calls AS (
    SELECT payload ->> '$.storage_account_name' AS storage_account,
           coalesce(payload ->> '$.operation', '') AS operation,
           try_cast(regexp_extract(payload ->> '$.latency_ms', '^[0-9]+$') AS BIGINT) AS latency_ms,
           time_generated >= TIMESTAMPTZ '2024-01-27 00:00:00+00' AS recent
    FROM (SELECT *, try_cast(properties_s AS JSON) AS payload FROM raw_diagnostics)
    WHERE category = 'Storage'
      AND time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
      AND time_generated < TIMESTAMPTZ '2024-02-03 00:00:00+00'
)
SELECT storage_account, operation,
       count(*) FILTER (NOT recent) AS earlier_calls,
       count(*) FILTER (recent) AS recent_calls,
       quantile_disc(latency_ms, 0.95) FILTER (NOT recent) AS earlier_p95_ms,
       quantile_disc(latency_ms, 0.95) FILTER (recent) AS recent_p95_ms,
       recent_p95_ms / nullif(earlier_p95_ms, 0) AS slowdown
FROM calls
WHERE storage_account <> '' AND latency_ms IS NOT NULL
GROUP BY storage_account, operation
