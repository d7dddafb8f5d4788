WITH infra AS ${clusters_with_log_counts}
SELECT sum(startup_success) / sum(startup_attempts) AS cluster_startup_success_rate,
       sum(startup_failures)::BIGINT AS cluster_startup_failure_count,
       avg(cluster_age_hours) AS avg_cluster_age_hours,
       sum(if(state = 'ERROR', 1, 0))::BIGINT AS cluster_error_count
FROM infra
