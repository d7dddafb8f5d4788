WITH base_tables AS (
    SELECT * FROM raw_tables WHERE table_type = 'BASE TABLE'
)
SELECT 'table_metadata' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM base_tables
UNION ALL SELECT 'table_accessibility', 'silver', count(*) FROM base_tables
UNION ALL SELECT 'data_product_metrics', 'gold', count(DISTINCT catalog_name) FROM base_tables
