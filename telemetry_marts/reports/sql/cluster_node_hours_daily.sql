WITH lifetimes AS (
    SELECT node_type_id, greatest(num_workers, 0)::DOUBLE + 1 AS nodes, start_time AS from_ms,
           CASE WHEN terminated_time BETWEEN 1 AND 9223372036854 THEN terminated_time
                WHEN state = 'RUNNING' THEN epoch_ms(TIMESTAMPTZ '2024-02-03 00:00:00+00')
           END AS to_ms
    FROM raw_clusters
    WHERE start_time BETWEEN 1 AND 9223372036854
),
days AS (
    SELECT DATE '2024-01-04' + n::INTEGER AS usage_date, epoch_ms(usage_date) AS day_ms
    FROM range(30) numbers(n)
),
pieces AS (
    SELECT *, (least(to_ms, day_ms + 86400000) - greatest(from_ms, day_ms)) / 3600000 AS hours
    FROM lifetimes JOIN days ON from_ms < day_ms + 86400000 AND to_ms > day_ms
    WHERE to_ms > from_ms
)
SELECT usage_date, node_type_id,
       count(*) AS cluster_count, sum(hours) AS cluster_hours, sum(hours * nodes) AS node_hours
FROM pieces
GROUP BY ALL
