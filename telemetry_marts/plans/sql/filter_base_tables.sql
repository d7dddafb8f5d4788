SELECT * FROM raw_tables WHERE table_type = 'BASE TABLE'
