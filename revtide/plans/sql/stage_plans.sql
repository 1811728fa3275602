SELECT plan_id, product_id, plan_name, plan_price, recurring AS billing_type FROM plans
