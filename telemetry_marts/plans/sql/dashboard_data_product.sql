SELECT * FROM ${gold_data_product_metrics}
