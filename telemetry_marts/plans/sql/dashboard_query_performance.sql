SELECT * FROM ${gold_query_performance_metrics}
