SELECT * FROM {movement_events} WHERE movement_type = 'expansion_mrr'
