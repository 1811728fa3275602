SELECT billing_month, plan_id,
       coalesce(n.net_mrr, 0) AS net_mrr, coalesce(c.collected_mrr, 0) AS collected_mrr,
       coalesce(n.net_mrr, 0) - coalesce(c.collected_mrr, 0) AS at_risk_mrr
FROM {net_mrr_anniversary} n JOIN {collected_mrr_anniversary} c USING (billing_month, plan_id)
