SELECT invoice_id, subscription_id, invoice_date, total_due AS amount_due, invoice_status
FROM invoices
