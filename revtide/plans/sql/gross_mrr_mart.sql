SELECT billing_month, product_id, plan_id, plan_name, billing_type, gross_mrr
FROM (
    SELECT plan_id, billing_month, sum(gross_monthly_amount) AS gross_mrr
    FROM {subscription_mrr} GROUP BY ALL
) JOIN {stage_plans} USING (plan_id)
