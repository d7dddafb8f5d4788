WITH log AS (
    SELECT *, if(json_valid(properties_s), properties_s, NULL) AS payload FROM raw_diagnostics
),
observed (entity_kind, entity_id, time, is_bad) AS (
    SELECT 'job', job_id::VARCHAR, start_time, result_state = 'FAILED' FROM raw_job_history
    UNION ALL
    SELECT 'warehouse', warehouse_id, start_time, duration_ms > 30000 FROM raw_query_history
    UNION ALL
    SELECT 'workspace', resource_id, time_generated, status_s = 'Unavailable'
    FROM log WHERE category = 'Workspace'
    UNION ALL
    SELECT 'cluster', payload ->> '$.ClusterId', time_generated, status_s = 'Failed'
    FROM log WHERE category = 'Clusters'
    UNION ALL
    SELECT 'storage', payload ->> '$.storage_account_name', time_generated, status_s = 'Failed'
    FROM log WHERE category = 'Storage'
),
days AS (
    SELECT entity_kind, entity_id, time::DATE AS day,
           count(*) AS total, count(*) FILTER (is_bad) AS bad
    FROM observed
    WHERE entity_id <> '' AND day BETWEEN DATE '2024-01-04' AND DATE '2024-02-02'
    GROUP BY ALL
),
troubled AS (
    SELECT entity_kind, entity_id, days.day,
           min(healthy.day) FILTER (healthy.day > days.day) AS resolved_on
    FROM days LEFT JOIN (FROM days WHERE 20 * bad < total) healthy USING (entity_kind, entity_id)
    WHERE days.bad >= 3 AND 5 * days.bad >= days.total
    GROUP BY ALL
),
alerts AS (
    SELECT entity_kind, entity_id, min(day) AS opened_on, resolved_on FROM troubled GROUP BY ALL
)
SELECT entity_kind, entity_id, opened_on, resolved_on,
       sum(total)::BIGINT AS observations, sum(bad)::BIGINT AS bad_observations
FROM alerts JOIN days USING (entity_kind, entity_id)
WHERE day >= opened_on AND (resolved_on IS NULL OR day < resolved_on)
GROUP BY ALL
