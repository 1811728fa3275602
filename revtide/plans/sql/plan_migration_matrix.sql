WITH latest AS {latest_subscription_plans}, switches AS (
    SELECT a.plan_id AS from_plan_id, b.plan_id AS to_plan_id, a.customer_id,
           a.end_date - a.start_date AS days, b.monthly_price - a.monthly_price AS gain
    FROM latest a JOIN latest b ON b.customer_id = a.customer_id AND b.start_date = a.end_date
    WHERE a.status IN ('upgraded', 'downgraded') AND b.subscription_id != a.subscription_id
    QUALIFY row_number() OVER (
        PARTITION BY a.subscription_id
        ORDER BY (a.product_id = b.product_id) IS TRUE DESC, b.subscription_id
    ) = 1
)
SELECT from_plan_id, to_plan_id, count(*) AS switches, count(DISTINCT customer_id) AS customers,
       avg(days) AS mean_days, sum(gain) AS mrr_change
FROM switches
GROUP BY ALL
