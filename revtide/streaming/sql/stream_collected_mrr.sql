SELECT billing_month, plan_id, collected_mrr
FROM {collected_mrr_mart}
WHERE collected_mrr IS NOT NULL
