-- Every customer that ever paid, in every month from the first paying month to the as-of month.
WITH paying AS (
    SELECT customer_id, billing_month, round(sum(worth), 4) AS total
    FROM {covered_months}
    WHERE is_latest AND customer_id IS NOT NULL
    GROUP BY ALL HAVING total > 0
), calendar AS (
    SELECT customer_id, min(billing_month) AS cohort_month,
           unnest(generate_series(min(billing_month), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
               AS billing_month
    FROM paying GROUP BY customer_id
)
SELECT customer_id, cohort_month, billing_month, coalesce(total, 0) AS mrr,
       lag(mrr, 1, 0) OVER months AS month_ago, lag(mrr, 12, 0) OVER months AS year_ago
FROM calendar LEFT JOIN paying USING (customer_id, billing_month)
WINDOW months AS (PARTITION BY customer_id ORDER BY billing_month)
