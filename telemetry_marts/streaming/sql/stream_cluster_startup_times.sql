WITH requests AS (
    SELECT coalesce(try_cast(properties_s AS JSON) ->> '$.ClusterId', '') AS cluster_id,
           coalesce(try_cast(properties_s AS JSON) ->> '$.request_id', '') AS request_id,
           status_s, time_generated
    FROM raw_diagnostics
    WHERE category = 'Clusters' AND time_generated IS NOT NULL
),
starts AS (
    SELECT cluster_id, request_id, min(time_generated) AS started_at
    FROM requests
    WHERE status_s = 'Started' AND cluster_id <> '' AND request_id <> ''
    GROUP BY ALL
)
SELECT s.cluster_id, s.request_id, started_at,
       coalesce(status_s, 'Unanswered') AS outcome,
       time_generated AS finished_at,
       (epoch_us(time_generated) - epoch_us(started_at)) / 1e6 AS startup_seconds
FROM starts s
LEFT JOIN requests r
    ON r.cluster_id = s.cluster_id AND r.request_id = s.request_id
    AND status_s IN ('Succeeded', 'Failed')
    AND time_generated BETWEEN started_at AND started_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY s.cluster_id, s.request_id ORDER BY time_generated, status_s = 'Failed' DESC
) = 1
