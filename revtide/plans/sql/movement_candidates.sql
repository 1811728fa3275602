-- Every subscription row with each of its predecessors, and again if it was cancelled.
WITH priced AS (SELECT *, if(billing_type = 'yearly', 12, 1) AS months FROM {subscription_plans})
SELECT s.*, s.start_date AS day, if(old.subscription_id IS NULL, 'new_mrr', NULL) AS plain_type,
       old.status AS old_status, old.plan_price AS old_price, old.months AS old_months
FROM priced s
LEFT JOIN priced old ON old.customer_id = s.customer_id AND old.end_date = s.start_date
UNION ALL BY NAME
SELECT *, cancel_date AS day, 'churned_mrr' AS plain_type FROM priced WHERE status = 'cancelled'
