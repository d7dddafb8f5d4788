SELECT * FROM ${bronze_job_history}
