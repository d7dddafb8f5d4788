WITH lines AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM raw_listing_lines
),
judged AS (
    SELECT *,
           CASE WHEN listing = 'clusters' AND json_type(doc, '$.cluster_id') = 'VARCHAR'
                    THEN doc ->> '$.cluster_id'
                WHEN listing = 'jobs' AND json_type(doc, '$.job_id') LIKE '%BIGINT'
                    THEN doc ->> '$.job_id'
                WHEN listing = 'job_runs' AND json_type(doc, '$.run_id') LIKE '%BIGINT'
                    THEN doc ->> '$.run_id' END AS entity_id,
           if(json_type(doc, '$.start_time') LIKE '%BIGINT', try_cast(doc ->> '$.start_time' AS BIGINT), NULL)
               AS start_ms,
           CASE WHEN listing NOT IN ('clusters', 'jobs', 'job_runs') THEN 'unknown_listing'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN entity_id IS NULL THEN 'no_id'
                ELSE 'loaded' END AS outcome
    FROM lines
)
SELECT line_id, listing, outcome,
       if(outcome = 'loaded', entity_id, NULL) AS entity_id,
       CASE WHEN outcome <> 'loaded' THEN NULL
            WHEN listing = 'clusters' AND json_type(doc, '$.state') = 'VARCHAR'
                THEN doc ->> '$.state'
            WHEN listing = 'job_runs' THEN doc ->> '$.state.life_cycle_state'
            WHEN listing = 'jobs' THEN 'ACTIVE' END AS state,
       CASE WHEN outcome = 'loaded' AND listing <> 'jobs'
             AND start_ms BETWEEN -9223372036854 AND 9223372036854
            THEN epoch_ms(start_ms)::TIMESTAMPTZ END AS start_time
FROM judged
