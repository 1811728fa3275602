SELECT *, new_mrr + expansion_mrr - churned_mrr - contraction_mrr AS net_mrr_movement
FROM (
    SELECT billing_month, product_id, plan_id, billing_type,
           sum(if(movement_type = 'new_mrr', amount, 0)) AS new_mrr,
           sum(if(movement_type = 'churned_mrr', amount, 0)) AS churned_mrr,
           sum(if(movement_type = 'expansion_mrr', amount, 0)) AS expansion_mrr,
           sum(if(movement_type = 'contraction_mrr', amount, 0)) AS contraction_mrr
    FROM (SELECT *, coalesce(movement_amount, 0) AS amount FROM {movement_events_normalized})
    GROUP BY ALL
)
