SELECT m.subscription_id, customer_id, plan_id, product_id, plan_name, billing_type,
       billing_month, status, invoice_id, invoice_status,
       collected_amount / period AS collected_monthly_amount
FROM {covered_months} m
LEFT JOIN {collected_invoices} i
       ON i.subscription_id = m.subscription_id
      AND i.invoice_month = if(period IS NULL, NULL, billing_month)
