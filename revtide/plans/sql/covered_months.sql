-- Every loaded subscription row with each month that it covers.
SELECT *, recurring AS billing_type,
       CAST(date_trunc('month', start_date) + to_months(n) AS DATE) AS billing_month,
       CASE recurring WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 12 END AS period,
       CAST(billing_month - to_months(n % period) AS DATE) AS anchor_month,
       if(plan_price > 0 AND period IS NOT NULL, plan_price / period, 0) AS worth
FROM (
    SELECT *, unnest(range(
        datediff('month', start_date, coalesce(cancel_date, end_date, DATE '2025-12-31')) + 1
    )) AS n
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY subscription_id ORDER BY loaded_at DESC) = 1
                   AS is_latest
        FROM subscriptions
    ) JOIN plans USING (plan_id)
)
