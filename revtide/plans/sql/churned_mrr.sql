SELECT * FROM {movement_events} WHERE movement_type = 'churned_mrr'
