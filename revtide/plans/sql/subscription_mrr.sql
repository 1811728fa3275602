SELECT m.subscription_id, customer_id, plan_id, product_id, plan_name, billing_type,
       billing_month, status, invoice_id, invoice_status,
       plan_price / period AS gross_monthly_amount, amount_due / period AS net_monthly_amount
FROM {covered_months} m
LEFT JOIN {invoice_months} i
       ON i.subscription_id = m.subscription_id
      AND i.invoice_month = if(period IS NULL, NULL, billing_month)
