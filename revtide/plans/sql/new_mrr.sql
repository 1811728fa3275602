SELECT * FROM {movement_events} WHERE movement_type = 'new_mrr'
