WITH logged AS ${log_counts_per_cluster}
SELECT cluster_id,
       coalesce(listed, false) AS in_listing,
       coalesce(described, false) AS in_metadata,
       coalesce(attempts, 0) AS log_events,
       coalesce(failures, 0) AS failed_events
FROM (SELECT cluster_id, true AS listed FROM raw_clusters)
FULL JOIN (SELECT DISTINCT cluster_id, true AS described FROM raw_cluster_metadata)
    USING (cluster_id)
FULL JOIN (SELECT * FROM logged WHERE cluster_id <> '') USING (cluster_id)
WHERE listed IS NULL OR described IS NULL OR attempts IS NULL
