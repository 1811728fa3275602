SELECT billing_month, plan_id,
       coalesce(sum(gross_monthly_amount), 0) AS gross_mrr,
       coalesce(sum(net_monthly_amount), 0) AS net_mrr,
       gross_mrr - net_mrr AS discount_mrr
FROM {subscription_mrr_anniversary}
GROUP BY billing_month, plan_id
