SELECT id AS warehouse_id, * EXCLUDE (id), TIMESTAMPTZ '2024-02-03 00:00:00+00' AS ingestion_ts
FROM raw_warehouses
