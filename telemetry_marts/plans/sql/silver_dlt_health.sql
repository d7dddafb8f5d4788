WITH flows AS ${bronze_dlt_definitions}
SELECT *, if(state = 'ACTIVE', 1, 0) AS is_active FROM flows
