SELECT invoice_id, subscription_id, invoice_date, invoice_status, collected_amount, invoice_month
FROM {invoice_months} JOIN {invoice_collections} USING (invoice_id)
