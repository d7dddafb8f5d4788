SELECT cluster_id, cluster_name, state, startup_attempts, startup_success, startup_failures,
       CASE WHEN abs(start_time::HUGEINT) BETWEEN 1 AND 9223372036854
             AND abs(terminated_time::HUGEINT) BETWEEN 1 AND 9223372036854
            THEN (terminated_time - start_time) / 3600000 END AS cluster_age_hours
FROM raw_clusters LEFT JOIN ${bronze_monitor_clusters} USING (cluster_id)
