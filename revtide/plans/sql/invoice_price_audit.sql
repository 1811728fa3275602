WITH itemised AS (
    SELECT invoice_id, coalesce(sum(amount) FILTER (line_type = 'charge'), 0) AS charged,
           coalesce(-sum(amount) FILTER (line_type = 'discount'), 0) AS discount_given
    FROM {latest_line_items} GROUP BY ALL
)
SELECT invoice_id, subscription_id, plan_id, plan_price, charged,
       least(coalesce(cost, 0), plan_price) AS discount_due, discount_given,
       round(abs(charged - plan_price), 6) > 0.01 AS wrong_price,
       round(abs(discount_given - discount_due), 6) > 0.01 AS wrong_discount,
       (charged - discount_given) - (plan_price - discount_due) AS overbilled
FROM {latest_invoices}
JOIN itemised USING (invoice_id)
JOIN {latest_subscription_plans} USING (subscription_id)
LEFT JOIN (SELECT invoice_id, sum(cost) AS cost FROM {grant_uses} GROUP BY ALL) USING (invoice_id)
WHERE invoice_date IS NOT NULL AND plan_price IS NOT NULL AND (wrong_price OR wrong_discount)
