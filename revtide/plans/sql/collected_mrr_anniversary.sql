SELECT billing_month, product_id, plan_id, plan_name, billing_type, collected_mrr
FROM (
    SELECT plan_id, billing_month, sum(collected_monthly_amount) AS collected_mrr
    FROM {subscription_collections_anniversary} GROUP BY ALL
) JOIN {stage_plans} USING (plan_id)
