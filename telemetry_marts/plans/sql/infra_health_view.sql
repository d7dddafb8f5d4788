WITH infra AS ${clusters_with_log_counts}
SELECT cluster_id, cluster_name, state,
       startup_attempts AS monitor_startup_attempts,
       startup_success AS monitor_startup_success,
       startup_success / startup_attempts AS monitor_startup_success_rate,
       cluster_age_hours
FROM infra
