SELECT pipeline_id,
       if(len(latest_updates) > 0, to_json(latest_updates)::VARCHAR, NULL) AS latest_updates
FROM raw_dlt_definitions
