SELECT * FROM ${gold_infra_metrics}
