WITH shard_rows AS (
    SELECT shard_id, column_names,
           unnest(row_values) AS cells, generate_subscripts(row_values, 1) AS row_no
    FROM raw_log_shards
),
named_cells AS (
    SELECT shard_id, row_no, place, column_names[place] AS name, cells[place] AS cell
    FROM (SELECT *, generate_subscripts(column_names, 1) AS place FROM shard_rows)
)
SELECT shard_id, row_no::INTEGER AS row_no,
       try_cast(arg_max_null(cell, place) FILTER (name = 'time_generated') AS TIMESTAMPTZ)
           AS time_generated,
       arg_max_null(cell, place) FILTER (name = 'category') AS category,
       arg_max_null(cell, place) FILTER (name = 'status_s') AS status_s,
       arg_max_null(cell, place) FILTER (name = 'properties_s') AS properties_s,
       arg_max_null(cell, place) FILTER (name = 'resource_id') AS resource_id,
       arg_max_null(cell, place) FILTER (name = 'level') AS level
FROM shard_rows LEFT JOIN named_cells USING (shard_id, row_no)
GROUP BY shard_id, row_no
