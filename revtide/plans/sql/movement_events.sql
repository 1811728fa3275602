SELECT customer_id, subscription_id, plan_id,
       CAST(date_trunc('month', day) AS DATE) AS billing_month, product_id, plan_name, billing_type,
       CASE WHEN old_status = 'upgraded' AND old_price < plan_price THEN 'expansion_mrr'
            WHEN old_status = 'downgraded' AND old_price > plan_price THEN 'contraction_mrr'
            ELSE plain_type END AS movement_type,
       if(plain_type IS NULL, abs(plan_price - old_price), plan_price) / months AS movement_amount
FROM {movement_candidates}
WHERE movement_type IS NOT NULL
