WITH dated AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS invoice_month,
           (sum(due_cents) OVER (PARTITION BY invoice_month))::BIGINT AS invoiced_cents
    FROM {invoices_in_cents} WHERE invoice_date IS NOT NULL
), cells AS (
    SELECT invoice_month, datediff('month', invoice_date, payment_date)::INT AS lag_months,
           count(*) AS payment_count, sum(received)::BIGINT AS cash_cents, invoiced_cents
    FROM dated JOIN {payments_in_cents} USING (invoice_id)
    WHERE succeeded AND payment_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE invoiced_cents,
       (sum(cash_cents) OVER (PARTITION BY invoice_month ORDER BY lag_months))::BIGINT
           AS cumulative_cents,
       invoiced_cents, cumulative_cents / nullif(invoiced_cents, 0) AS collected_share
FROM cells
