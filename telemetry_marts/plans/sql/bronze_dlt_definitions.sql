SELECT * REPLACE (
           if(len(latest_updates) > 0, to_json(latest_updates)::VARCHAR, NULL) AS latest_updates
       ),
       TIMESTAMPTZ '2024-02-03 00:00:00+00' AS ingestion_ts
FROM raw_dlt_definitions
