WITH lines AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM raw_listing_lines
),
polls AS (
    SELECT doc ->> '$.cluster_id' AS cluster_id, polled_at,
           arg_max(doc ->> '$.state', line_id) AS state
    FROM lines
    WHERE listing = 'clusters'
      AND json_type(doc, '$.cluster_id') = 'VARCHAR' AND json_type(doc, '$.state') = 'VARCHAR'
    GROUP BY ALL
),
stretches AS (
    SELECT * FROM polls
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cluster_id ORDER BY polled_at)
)
SELECT cluster_id, polled_at AS changed_at, lag(state) OVER by_cluster AS from_state,
       state AS to_state, lag(polled_at) OVER by_cluster AS from_state_since
FROM stretches
WINDOW by_cluster AS (PARTITION BY cluster_id ORDER BY polled_at)
QUALIFY from_state IS NOT NULL
