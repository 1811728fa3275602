SELECT billing_month, plan_id,
       coalesce(sum(amount) FILTER (loaded_at < billing_month + INTERVAL 1 MONTH), 0) AS at_close,
       coalesce(sum(amount) FILTER (loaded_at >= billing_month + INTERVAL 1 MONTH), 0) AS restated,
       coalesce(sum(amount), 0) AS collected_mrr
FROM (
    SELECT billing_month, plan_id, amount_paid / period AS amount, p.loaded_at
    FROM {covered_months} m
    LEFT JOIN {invoice_months} i
           ON i.subscription_id = m.subscription_id AND i.invoice_month = m.billing_month
    LEFT JOIN payments p ON p.invoice_id = i.invoice_id AND p.payment_status = 'success'
)
GROUP BY billing_month, plan_id
