SELECT * FROM {net_mrr_mart}
