SELECT * FROM raw_diagnostics WHERE time_generated >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
