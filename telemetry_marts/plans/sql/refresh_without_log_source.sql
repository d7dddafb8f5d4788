SELECT NULL::DOUBLE AS cluster_startup_success_rate,
       NULL::BIGINT AS cluster_startup_failure_count,
       avg(CASE WHEN abs(start_time::HUGEINT) BETWEEN 1 AND 9223372036854
                 AND abs(terminated_time::HUGEINT) BETWEEN 1 AND 9223372036854
                THEN (terminated_time - start_time) / 3600000 END) AS avg_cluster_age_hours,
       sum(if(state = 'ERROR', 1, 0))::BIGINT AS cluster_error_count
FROM raw_clusters
