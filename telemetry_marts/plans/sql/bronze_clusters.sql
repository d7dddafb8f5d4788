SELECT cluster_id, cluster_name, state, state_message,
       if(start_time BETWEEN -9223372036854 AND 9223372036854, epoch_ms(start_time), NULL)::TIMESTAMPTZ
           AS start_time,
       if(terminated_time BETWEEN -9223372036854 AND 9223372036854, epoch_ms(terminated_time), NULL)::TIMESTAMPTZ
           AS terminate_time,
       cluster_source, node_type_id, driver_node_type_id, spark_version, num_workers,
       autotermination_minutes, enable_elastic_disk, policy_id, single_user_name,
       creator_user_name, TIMESTAMPTZ '2024-02-03 00:00:00+00' AS ingestion_ts
FROM raw_clusters
