SELECT *, new_mrr + expansion_mrr - churned_mrr - contraction_mrr AS net_mrr_movement
FROM (
    SELECT billing_month, product_id, plan_id, billing_type,
           sum(if(movement_type = 'new_mrr', movement_amount, 0)) AS new_mrr,
           sum(if(movement_type = 'churned_mrr', movement_amount, 0)) AS churned_mrr,
           sum(if(movement_type = 'expansion_mrr', movement_amount, 0)) AS expansion_mrr,
           sum(if(movement_type = 'contraction_mrr', movement_amount, 0)) AS contraction_mrr
    FROM {movement_events} GROUP BY ALL
)
