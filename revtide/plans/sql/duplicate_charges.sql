WITH charges AS (
    SELECT p.*, subscription_id, due_cents,
           received > 0
           AND EXISTS (FROM range(1, 5) parts(n) WHERE abs(received - due_cents / n) < 1)
           AND EXISTS (
               FROM {payments_in_cents} e
               WHERE e.succeeded AND e.invoice_id = p.invoice_id AND e.received = p.received
                 AND (p.payment_date - e.payment_date BETWEEN 1 AND 3
                      OR p.payment_date = e.payment_date AND p.payment_id > e.payment_id)
           ) AS again
    FROM {payments_in_cents} p JOIN {invoices_in_cents} USING (invoice_id)
    WHERE succeeded AND due_cents > 0
)
SELECT invoice_id, subscription_id, due_cents, sum(received)::BIGINT AS paid_cents,
       count(*) FILTER (again) AS repeats,
       least(sum(received) FILTER (again), paid_cents - due_cents)::BIGINT AS refund_cents
FROM charges
GROUP BY invoice_id, subscription_id, due_cents
HAVING repeats > 0 AND paid_cents > due_cents
