SELECT product_id, date_trunc('month', free)::DATE AS signup_month, count(*) AS signups,
       count(paid) AS converted, count(*) FILTER (paid - free <= 90) AS converted_in_90_days,
       converted / signups AS conversion_rate, avg(paid - free) AS mean_days
FROM (
    SELECT customer_id, product_id, min(start_date) FILTER (plan_price = 0) AS free,
           min(start_date) FILTER (plan_price > 0) AS paid
    FROM {latest_subscription_plans}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND start_date <= DATE '2025-12-31'
    GROUP BY ALL
)
WHERE free IS NOT NULL AND (paid IS NULL OR paid >= free)
GROUP BY product_id, signup_month
