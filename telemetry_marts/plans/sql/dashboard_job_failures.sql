SELECT * FROM ${gold_job_metrics} ORDER BY failed_runs DESC
