WITH days AS (
    SELECT payment_date, count(*) AS attempts, count(*) FILTER (failed) AS failures
    FROM (
        FROM {payments_in_cents} WHERE (succeeded OR failed) AND invoice_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY invoice_id, payment_date ORDER BY payment_id) = 1
    )
    GROUP BY payment_date
), compared AS (
    SELECT d.*, d.failures / d.attempts AS failure_rate,
           (sum(e.failures) + 1) / (sum(e.attempts) + 2) AS usual_rate
    FROM days d JOIN days e ON d.payment_date - e.payment_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *,
       (failure_rate - usual_rate) / sqrt(usual_rate * (1 - usual_rate) / attempts) AS z_score
FROM compared
WHERE z_score >= 5 AND failure_rate >= 2 * usual_rate
