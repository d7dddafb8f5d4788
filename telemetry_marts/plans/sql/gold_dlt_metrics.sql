SELECT pipeline_id, name,
       count(*) AS dlt_pipeline_count,
       count(*) FILTER (state = 'ACTIVE') AS active_dlt_pipelines
FROM raw_dlt_definitions
GROUP BY ALL
