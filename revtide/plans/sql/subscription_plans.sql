SELECT customer_id, subscription_id, plan_id, start_date, end_date, cancel_date, status,
       product_id, plan_price, plan_name, recurring AS billing_type
FROM subscriptions JOIN plans USING (plan_id)
