SELECT plan_id, date_trunc('month', day)::DATE AS billing_month, count(*) AS bills_due,
       sum(plan_price) AS list_amount
FROM (
    SELECT *, start_date + to_months(n) AS day
    FROM (
        SELECT *, unnest(range(datediff('month', start_date, DATE '2026-12-31') + 1)) AS n
        FROM {latest_subscription_plans}
    )
)
WHERE (recurring = 'monthly' OR recurring = 'yearly' AND n % 12 = 0)
  AND (n = 0 OR stop_date IS NULL OR day < stop_date)
  AND day > DATE '2025-12-31'
GROUP BY ALL
