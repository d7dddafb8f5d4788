WITH updates AS (
    SELECT pipeline_id, cluster_id, unnest(latest_updates) AS entry FROM raw_dlt_definitions
    UNION
    SELECT pipeline_id, cluster_id, NULL FROM raw_dlt_definitions
)
SELECT pipeline_id, cluster_id,
       count(entry) OVER flow AS update_count,
       count(*) FILTER (entry.state = 'FAILED') OVER flow AS failed_updates,
       entry.update_id AS last_update_id,
       entry.state AS last_update_state,
       raw_clusters.state AS cluster_state
FROM updates LEFT JOIN raw_clusters USING (cluster_id)
WINDOW flow AS (PARTITION BY pipeline_id, cluster_id)
QUALIFY row_number() OVER (
    flow ORDER BY entry.creation_time DESC NULLS LAST, entry.update_id DESC NULLS LAST,
                  entry.state DESC NULLS LAST
) = 1
