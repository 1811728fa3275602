WITH totals AS (
    SELECT customer_id, billing_month, unnest(['net', 'collected']) AS basis,
           unnest([round(sum(net_mrr), 4), round(sum(collected_mrr), 4)]) AS total
    FROM {subscription_revenue_fact}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, billing_month
), steps AS (
    SELECT basis, billing_month, coalesce(earlier.total, 0) AS was, coalesce(totals.total, 0) AS now
    FROM totals
    FULL JOIN (
        SELECT * REPLACE ((billing_month + INTERVAL 1 MONTH)::DATE AS billing_month) FROM totals
    ) earlier USING (customer_id, basis, billing_month)
)
SELECT basis, billing_month,
       sum(if(was = 0, now, 0)) AS started,
       sum(if(now = 0, -was, 0)) AS stopped,
       sum(if(was != 0 AND now != 0, greatest(now - was, 0), 0)) AS increased,
       sum(if(was != 0 AND now != 0, least(now - was, 0), 0)) AS decreased
FROM steps
WHERE was != now AND billing_month <= DATE '2025-12-01'
GROUP BY ALL
