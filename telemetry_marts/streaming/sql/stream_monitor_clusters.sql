SELECT * FROM ${bronze_monitor_clusters}
