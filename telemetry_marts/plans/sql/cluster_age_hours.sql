WITH clusters AS ${bronze_clusters}
SELECT cluster_id, start_time, terminate_time,
       (nullif(epoch_ms(terminate_time), 0) - nullif(epoch_ms(start_time), 0)) / 3600000
           AS cluster_age_hours
FROM clusters
