SELECT cluster_id, state,
       if(state = 'RUNNING', 1, 0) AS startup_success, if(state = 'ERROR', 1, 0) AS startup_failure
FROM raw_clusters
