SELECT * FROM ${silver_table_accessibility}
