SELECT window_start, payment_method, count(*) AS attempts,
       count(*) FILTER (payment_status = 'failed') AS failures, failures / attempts AS failure_rate
FROM (
    SELECT *, payment_date - unnest(range(7))::INT AS window_start
    FROM (SELECT DISTINCT payment_id, payment_date, payment_method, payment_status FROM payments)
    WHERE payment_date IS NOT NULL AND payment_status IN ('success', 'failed')
)
GROUP BY window_start, payment_method
