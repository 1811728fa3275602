SELECT i.invoice_id, subscription_id, invoice_date, total_due,
       count(*) FILTER (payment_status = 'failed') AS failed_attempts
FROM {latest_invoices} i
LEFT JOIN {latest_payments} p ON p.invoice_id = i.invoice_id AND payment_date <= invoice_date + 30
WHERE total_due > 0 AND invoice_date <= DATE '2025-12-01'
GROUP BY ALL
HAVING count(*) FILTER (payment_status = 'success' AND amount_paid > 0) = 0
