SELECT subscription_id, customer_id, plan_id, billing_type, billing_month, anchor_month
FROM {covered_months}
