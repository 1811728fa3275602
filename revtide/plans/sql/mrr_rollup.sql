SELECT billing_month,
       CASE WHEN grouping(product_id) = 0 THEN 'product' WHEN grouping(plan_id) = 0 THEN 'plan'
            WHEN grouping(billing_type) = 0 THEN 'cadence' ELSE 'company' END AS level,
       product_id, plan_id, billing_type,
       sum(gross_monthly_amount) AS gross_mrr, sum(net_monthly_amount) AS net_mrr,
       sum(collected_monthly_amount) AS collected_mrr
FROM ({subscription_mrr} UNION ALL BY NAME {subscription_collections})
GROUP BY billing_month, GROUPING SETS ((), (product_id), (plan_id), (billing_type))
