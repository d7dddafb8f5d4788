SELECT * FROM raw_diagnostics WHERE category = 'Clusters'
