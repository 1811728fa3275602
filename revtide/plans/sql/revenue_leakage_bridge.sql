WITH bills AS (
    SELECT subscription_id, date_trunc('month', invoice_date) AS anchor_month,
           coalesce(total_due, 0) AS due,
           (SELECT coalesce(sum(amount), 0) FROM {latest_line_items} l
            WHERE l.invoice_id = i.invoice_id AND line_type = 'discount') AS given,
           (SELECT coalesce(sum(amount_paid), 0) FROM {payments_in_cents} p
            WHERE p.invoice_id = i.invoice_id AND succeeded AND amount_paid > 0) AS charged,
           (SELECT coalesce(sum(amount_paid), 0) FROM {payments_in_cents} p
            WHERE p.invoice_id = i.invoice_id AND succeeded AND amount_paid < 0) AS returned
    FROM {latest_invoices} i
), pairs AS (
    SELECT *, coalesce(plan_price, 0) AS price, coalesce(1 / period, 0) AS part,
           row_number() OVER (PARTITION BY subscription_id, billing_month) AS nth
    FROM {covered_months} LEFT JOIN bills USING (subscription_id, anchor_month)
    WHERE is_latest
)
SELECT billing_month, plan_id,
       sum(part * if(nth = 1, price, 0)) AS gross_mrr,
       sum(part * if(due IS NULL, -price, 0)) AS unbilled,
       sum(part * if(nth > 1, price, 0)) AS billed_again,
       sum(part * coalesce(given, 0)) AS discounts,
       sum(part * coalesce(due - given - price, 0)) AS other_adjustments,
       sum(part * coalesce(due, 0)) AS net_mrr,
       sum(part * least(charged - due, 0)) AS unpaid,
       sum(part * if(due < 0, charged, greatest(charged - due, 0))) AS overpaid,
       sum(part * if(due < returned, returned - due, 0)) AS credit_unrefunded,
       sum(part * if(due < 0, least(returned - due, 0), coalesce(returned, 0))) AS refunded,
       sum(part * coalesce(charged + returned, 0)) AS collected_mrr
FROM pairs
GROUP BY billing_month, plan_id
