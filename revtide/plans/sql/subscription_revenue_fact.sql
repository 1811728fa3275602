WITH cash AS (
    SELECT invoice_id, sum(amount_paid) AS received
    FROM {latest_payments} WHERE payment_status = 'success' GROUP BY ALL
)
SELECT m.subscription_id, billing_month, customer_id, plan_id, product_id,
       plan_price / period AS gross_mrr,
       sum(total_due / period) AS net_mrr,
       sum(received / period) AS collected_mrr
FROM {covered_months} m
LEFT JOIN {latest_invoices} i
       ON i.subscription_id = m.subscription_id AND date_trunc('month', invoice_date) = anchor_month
LEFT JOIN cash USING (invoice_id)
WHERE is_latest
GROUP BY ALL
