WITH days AS (
    SELECT invoice_id, payment_date, count(DISTINCT payment_id) AS n,
           payment_date - lag(payment_date) OVER (PARTITION BY invoice_id ORDER BY payment_date)
               AS pause
    FROM payments
    WHERE payment_status = 'failed' AND invoice_id IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY invoice_id, payment_date
), numbered AS (
    SELECT *,
           count(*) FILTER (pause >= 8) OVER (PARTITION BY invoice_id ORDER BY payment_date)
               AS episode
    FROM days
)
SELECT invoice_id, min(payment_date) AS first_date, max(payment_date) AS last_date,
       sum(n)::BIGINT AS failures
FROM numbered
GROUP BY invoice_id, episode
