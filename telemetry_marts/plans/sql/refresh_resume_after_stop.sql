SELECT table_name, 'bronze' AS layer, 1 AS attempt, row_count FROM ${refresh_bronze}
UNION ALL
SELECT table_name, 'silver', if(table_name = 'infra_health', 1, 2), row_count FROM ${refresh_silver}
UNION ALL
SELECT table_name, 'gold', 2, row_count FROM ${refresh_gold}
