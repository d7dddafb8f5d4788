WITH logged AS ${log_counts_per_cluster}
SELECT ['both', 'node_type', 'version', 'all'][1 + grouping(node_type_id, spark_version)]
           AS grouped_by,
       node_type_id, spark_version,
       count(*) AS cluster_count,
       count(*) FILTER (state = 'ERROR') AS error_clusters,
       coalesce(sum(attempts), 0)::BIGINT AS startup_attempts,
       coalesce(sum(failures), 0)::BIGINT AS startup_failures,
       sum(failures) / sum(attempts) AS failure_rate
FROM raw_clusters LEFT JOIN logged USING (cluster_id)
GROUP BY CUBE (node_type_id, spark_version)
