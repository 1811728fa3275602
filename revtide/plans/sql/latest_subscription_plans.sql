SELECT *, recurring AS billing_type,
       coalesce(cancel_date, end_date) AS stop_date,
       plan_price / if(recurring = 'yearly', 12, 1) AS monthly_price,
       if(plan_price > 0 AND recurring IN ('monthly', 'yearly'), monthly_price, 0) AS worth
FROM {latest_subscriptions} JOIN plans USING (plan_id)
