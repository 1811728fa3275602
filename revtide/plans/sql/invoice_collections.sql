SELECT invoice_id, sum(amount_paid) AS collected_amount
FROM payments
WHERE payment_status = 'success' AND invoice_id IS NOT NULL
GROUP BY invoice_id
