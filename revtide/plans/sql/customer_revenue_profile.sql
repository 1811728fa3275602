WITH subs AS {latest_subscriptions}, bills AS (
    SELECT customer_id, invoice_id, due_cents
    FROM {invoices_in_cents} JOIN subs USING (subscription_id)
), held AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (status = 'active') AS active,
           min(start_date) AS first_start_date,
           first(plan_id ORDER BY start_date DESC, subscription_id DESC)
               FILTER (start_date IS NOT NULL) AS latest_plan_id
    FROM subs GROUP BY ALL
), invoiced AS (
    SELECT customer_id, count(*) AS n, sum(due_cents) AS cents FROM bills GROUP BY ALL
), discounted AS (
    SELECT customer_id, -sum(round(amount * 100)) AS cents
    FROM bills JOIN {latest_line_items} USING (invoice_id)
    WHERE line_type = 'discount' GROUP BY ALL
), paid AS (
    SELECT customer_id, sum(received) AS cents, count(*) FILTER (failed) AS failures,
           max(payment_date) FILTER (succeeded) AS last_paid_date
    FROM bills JOIN {payments_in_cents} USING (invoice_id) GROUP BY ALL
)
SELECT customer_id, coalesce(held.n, 0) AS subscription_count, coalesce(active, 0) AS active_count,
       first_start_date, latest_plan_id, coalesce(invoiced.n, 0) AS invoice_count,
       coalesce(invoiced.cents, 0)::BIGINT AS invoiced_cents,
       coalesce(discounted.cents, 0)::BIGINT AS discount_cents,
       coalesce(paid.cents, 0)::BIGINT AS collected_cents,
       last_paid_date, coalesce(failures, 0) AS failed_payments
FROM {latest_customers}
LEFT JOIN held USING (customer_id)
LEFT JOIN invoiced USING (customer_id)
LEFT JOIN discounted USING (customer_id)
LEFT JOIN paid USING (customer_id)
