WITH lifetimes AS (
    SELECT creator_user_name, greatest(num_workers, 0) + 1 AS nodes,
           greatest(start_time, epoch_ms(TIMESTAMP '2024-01-04')) AS since,
           CASE WHEN terminated_time BETWEEN 1 AND 9223372036854
                    THEN least(terminated_time, epoch_ms(TIMESTAMP '2024-02-03'))
                WHEN state = 'RUNNING' THEN epoch_ms(TIMESTAMP '2024-02-03') END AS until
    FROM raw_clusters
    WHERE start_time BETWEEN 1 AND 9223372036854
),
uses AS (
    SELECT creator_user_name AS user_email, (until - since) / 3600000 * nodes AS hours
    FROM lifetimes
    WHERE until > since
    UNION ALL BY NAME
    SELECT DISTINCT query_id, user_email, duration_ms, data_scanned_bytes
    FROM raw_query_history
    WHERE start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
      AND start_time < TIMESTAMPTZ '2024-02-03 00:00:00+00'
)
SELECT nullif(lower(trim(user_email, ' ')), '') AS user_name,
       count(hours) AS cluster_count,
       coalesce(sum(hours), 0) AS node_hours,
       count(query_id) AS query_count,
       sum(greatest(duration_ms, 0)) / 3600000 AS query_hours,
       sum(greatest(data_scanned_bytes, 0))::BIGINT AS scanned_bytes
FROM uses
GROUP BY ALL
