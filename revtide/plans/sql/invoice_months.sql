SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month FROM {stage_invoices}
