WITH monitor_clusters AS ${bronze_monitor_clusters}
SELECT cluster_id, resource_id,
       startup_attempts AS monitor_startup_attempts,
       startup_success AS monitor_startup_success,
       startup_failures AS monitor_startup_failures,
       last_attempt
FROM monitor_clusters
