WITH covered AS (
    SELECT * FROM {covered_months} WHERE is_latest AND product_id IS NOT NULL
), calendar AS (
    SELECT product_id,
           unnest(generate_series(min(billing_month), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
               AS billing_month
    FROM covered GROUP BY product_id
), months AS (
    SELECT product_id, billing_month, coalesce(sum(worth), 0) AS mrr,
           count(DISTINCT customer_id) FILTER (worth > 0) AS paying_customers
    FROM calendar LEFT JOIN covered USING (product_id, billing_month)
    GROUP BY ALL
)
SELECT product_id, billing_month, mrr, mrr * 12 AS arr, paying_customers,
       mrr / nullif(paying_customers, 0) AS mrr_per_customer,
       mrr / nullif(lag(mrr, 1) OVER in_time, 0) AS month_ratio,
       mrr / nullif(lag(mrr, 12) OVER in_time, 0) AS year_ratio
FROM months
WINDOW in_time AS (PARTITION BY product_id ORDER BY billing_month)
