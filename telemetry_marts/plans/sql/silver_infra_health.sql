WITH clusters AS ${bronze_clusters},
monitor_clusters AS ${bronze_monitor_clusters}
SELECT clusters.*,
       if(state = 'RUNNING', 1, 0) AS startup_success,
       if(state = 'ERROR', 1, 0) AS startup_failure,
       (nullif(epoch_ms(terminate_time), 0) - nullif(epoch_ms(start_time), 0)) / 3600000
           AS cluster_age_hours,
       m.resource_id,
       m.startup_attempts AS monitor_startup_attempts,
       m.startup_success AS monitor_startup_success,
       m.startup_failures AS monitor_startup_failures,
       m.last_attempt
FROM clusters LEFT JOIN monitor_clusters m USING (cluster_id)
