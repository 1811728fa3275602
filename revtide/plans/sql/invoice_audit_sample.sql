SELECT *, len(range(100000, running_cents + 1, 200000))
          - len(range(100000, running_cents - due_cents + 1, 200000)) AS marks
FROM (
    SELECT invoice_id, subscription_id, invoice_date, round(total_due * 100)::BIGINT AS due_cents,
           (sum(due_cents) OVER (ORDER BY invoice_id))::BIGINT AS running_cents
    FROM {latest_invoices}
    WHERE due_cents > 0
)
WHERE marks > 0
