SELECT billing_month, product_id, plan_id, plan_name, billing_type, net_mrr
FROM (
    SELECT plan_id, billing_month, sum(net_monthly_amount) AS net_mrr
    FROM {subscription_mrr_anniversary} GROUP BY ALL
) JOIN {stage_plans} USING (plan_id)
