SELECT subscription_id, customer_id, plan_id, start_date, end_date, status, cancel_date
FROM subscriptions
