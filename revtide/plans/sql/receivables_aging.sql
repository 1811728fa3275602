WITH balances AS (
    SELECT i.invoice_id, subscription_id, invoice_date, DATE '2025-12-31' - invoice_date AS age,
           due_cents - coalesce(sum(received), 0) AS balance
    FROM {invoices_in_cents} i
    LEFT JOIN {payments_in_cents} p
           ON p.invoice_id = i.invoice_id AND payment_date <= DATE '2025-12-31'
    WHERE invoice_date <= DATE '2025-12-31'
    GROUP BY i.invoice_id, subscription_id, invoice_date, due_cents
)
SELECT customer_id, count(*) AS open_invoices, min(invoice_date) AS oldest_invoice_date,
       sum(if(age <= 30, balance, 0))::BIGINT AS cents_0_30,
       sum(if(age BETWEEN 31 AND 60, balance, 0))::BIGINT AS cents_31_60,
       sum(if(age BETWEEN 61 AND 90, balance, 0))::BIGINT AS cents_61_90,
       sum(if(age > 90, balance, 0))::BIGINT AS cents_over_90,
       sum(balance)::BIGINT AS total_cents
FROM balances LEFT JOIN {latest_subscriptions} USING (subscription_id)
WHERE balance > 0
GROUP BY customer_id
