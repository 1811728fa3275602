SELECT * FROM {movement_events} WHERE movement_type = 'contraction_mrr'
