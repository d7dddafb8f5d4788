WITH activity AS (
    SELECT cluster_id, max(last_activity_time) AS last_activity_time
    FROM raw_cluster_metadata
    GROUP BY ALL
)
SELECT cluster_id, creator_user_name, autotermination_minutes, last_activity_time,
       (epoch_us(TIMESTAMPTZ '2024-02-03 00:00:00+00') - epoch_us(last_activity_time)) / 3600e6
           AS idle_hours,
       idle_hours * (greatest(num_workers, 0)::DOUBLE + 1) AS idle_node_hours
FROM raw_clusters JOIN activity USING (cluster_id)
WHERE state = 'RUNNING' AND idle_hours > 2
