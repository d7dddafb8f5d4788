SELECT properties_s AS payload,
       coalesce(try_cast(properties_s AS JSON) ->> '$.ClusterId', '') AS cluster_id,
       coalesce(try_cast(properties_s AS JSON) ->> '$.storage_account_name', '') AS storage_account
FROM raw_diagnostics
