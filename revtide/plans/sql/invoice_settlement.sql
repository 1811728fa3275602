SELECT invoice_id, due_cents, count(payment_id) AS attempts,
       count(*) FILTER (failed) AS failed_attempts,
       coalesce(sum(received), 0)::BIGINT AS paid_cents,
       min(payment_date) FILTER (so_far >= due_cents) AS settled_date,
       (settled_date - invoice_date)::INT AS days_to_settle,
       CASE WHEN paid_cents <= 0 THEN 'unpaid' WHEN paid_cents < due_cents THEN 'partial'
            WHEN paid_cents = due_cents THEN 'paid' ELSE 'overpaid' END AS state,
       CASE invoice_status WHEN 'paid' THEN paid_cents < due_cents
            WHEN 'past_due' THEN paid_cents >= due_cents ELSE false END AS status_conflict
FROM {invoices_in_cents}
LEFT JOIN (
    SELECT *,
           sum(received) OVER (PARTITION BY invoice_id ORDER BY payment_date NULLS LAST) AS so_far
    FROM {payments_in_cents}
) USING (invoice_id)
WHERE due_cents > 0
GROUP BY invoice_id, due_cents, invoice_date, invoice_status
