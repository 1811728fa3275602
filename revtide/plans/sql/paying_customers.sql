-- The exact counts that approx_paying_customers estimates.
WITH covered AS (
    SELECT billing_month, customer_id, unnest([product_id, NULL]) AS product_id
    FROM {covered_months} m
    WHERE is_latest AND customer_id IS NOT NULL AND m.product_id IS NOT NULL AND plan_price > 0
      AND billing_month <= DATE '2025-12-01'
)
SELECT m.billing_month, m.product_id,
       count(*) FILTER (c.billing_month = m.billing_month) AS subscription_count,
       count(DISTINCT customer_id) FILTER (c.billing_month = m.billing_month) AS month_customers,
       count(DISTINCT customer_id) AS year_customers
FROM (SELECT DISTINCT billing_month, product_id FROM covered) m
JOIN covered c
  ON c.product_id IS NOT DISTINCT FROM m.product_id
 AND datediff('month', c.billing_month, m.billing_month) BETWEEN 0 AND 11
GROUP BY m.billing_month, m.product_id
