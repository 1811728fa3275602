WITH booked AS (
    SELECT * FROM ({gross_mrr_mart} UNION ALL BY NAME {mrr_movements_mart})
    WHERE billing_month IS NOT NULL
), calendar AS (
    SELECT product_id,
           unnest(generate_series(min(billing_month), max(billing_month), INTERVAL 1 MONTH))::DATE
               AS billing_month
    FROM booked GROUP BY product_id
), totals AS (
    SELECT product_id, billing_month, coalesce(sum(gross_mrr), 0) AS gross,
           coalesce(sum(net_mrr_movement), 0) AS movement
    FROM (FROM calendar UNION ALL BY NAME FROM booked) GROUP BY ALL
)
SELECT product_id, billing_month, gross AS gross_mrr,
       gross - lag(gross, 1, 0) OVER (PARTITION BY product_id ORDER BY billing_month)
           AS gross_change,
       movement AS net_mrr_movement, gross_change - movement AS unexplained
FROM totals
