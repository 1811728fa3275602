WITH terms AS (
    SELECT *, start_date + to_years(n) AS opens, start_date + to_years(n + 1) AS closes,
           CASE WHEN stop_date IS NULL OR closes < stop_date THEN 'renewed'
                WHEN status IN ('upgraded', 'downgraded') THEN 'switched'
                ELSE 'lost' END AS outcome
    FROM (
        SELECT *, unnest(range(2026 - year(start_date))) AS n
        FROM {latest_subscription_plans} WHERE recurring = 'yearly'
    )
)
SELECT plan_id, date_trunc('month', closes)::DATE AS renewal_month, count(*) AS terms_due,
       count(*) FILTER (outcome = 'renewed') AS renewed,
       count(*) FILTER (outcome = 'switched') AS switched,
       count(*) FILTER (outcome = 'lost') AS lost,
       renewed / terms_due AS renewal_rate, renewed * plan_price AS renewed_value
FROM terms
WHERE (stop_date IS NULL OR opens < stop_date) AND closes <= DATE '2025-12-31'
GROUP BY plan_id, renewal_month, plan_price
