WITH lines AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM raw_listing_lines
)
SELECT line_id, polled_at,
       if(json_type(doc, '$.run_id') LIKE '%BIGINT', try_cast(doc ->> '$.run_id' AS BIGINT), NULL)
           AS run_id,
       if(json_type(doc, '$.job_id') LIKE '%BIGINT', try_cast(doc ->> '$.job_id' AS BIGINT), NULL)
           AS job_id,
       if(json_type(doc, '$.start_time') LIKE '%BIGINT', try_cast(doc ->> '$.start_time' AS BIGINT), NULL)
           AS start_time,
       if(json_type(doc, '$.end_time') LIKE '%BIGINT', try_cast(doc ->> '$.end_time' AS BIGINT), NULL)
           AS end_time,
       doc ->> '$.state.result_state' AS result_state,
       doc ->> '$.state.life_cycle_state' AS life_cycle_state
FROM lines
WHERE listing = 'job_runs' AND run_id IS NOT NULL
