SELECT query_id, data_scanned_bytes, rows_produced,
       data_scanned_bytes / nullif(rows_produced, 0) AS bytes_per_row
FROM raw_query_history
