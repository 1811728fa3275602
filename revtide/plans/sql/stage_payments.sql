SELECT payment_id, invoice_id, payment_date, amount_paid, payment_method, payment_status
FROM payments
