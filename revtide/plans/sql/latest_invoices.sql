SELECT * FROM invoices
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1
