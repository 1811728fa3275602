SELECT customer_id, subscription_id, plan_id,
       CAST(date_trunc('month', day) AS DATE) AS billing_month, product_id, plan_name, billing_type,
       CASE WHEN old_status = 'upgraded' AND gain > 0 THEN 'expansion_mrr'
            WHEN old_status = 'downgraded' AND gain < 0 THEN 'contraction_mrr'
            ELSE plain_type END AS movement_type,
       if(plain_type IS NULL, abs(gain), plan_price / months) AS movement_amount
FROM (SELECT *, plan_price / months - old_price / old_months AS gain FROM {movement_candidates})
WHERE movement_type IS NOT NULL
