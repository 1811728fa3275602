WITH numbered AS (
    SELECT *, row_number() OVER in_turn AS turn,
           payment_date - lag(payment_date) OVER in_turn AS waited
    FROM {payments_in_cents}
    WHERE invoice_id IS NOT NULL AND payment_date IS NOT NULL AND (succeeded OR failed)
    WINDOW in_turn AS (PARTITION BY invoice_id ORDER BY payment_date, payment_id)
), runs AS (
    SELECT *, turn - 1 - coalesce(max(if(succeeded, turn, NULL)) OVER (
        PARTITION BY invoice_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS run
    FROM numbered
)
SELECT least(run, 5)::INT AS prior_failures, payment_method, count(*) AS retries,
       count(*) FILTER (succeeded) AS recovered, sum(received)::BIGINT AS recovered_cents,
       avg(succeeded::INT) AS recovery_rate, avg(waited) AS mean_wait_days
FROM runs
WHERE run > 0
GROUP BY ALL
