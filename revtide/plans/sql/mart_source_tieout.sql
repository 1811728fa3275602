WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS source_row, * FROM payments WHERE payment_status = 'success'
), traced AS MATERIALIZED (
    SELECT 'net' AS mart, row_number() OVER () AS source_row, invoice_date AS day,
           total_due AS amount, invoice_id, subscription_id, invoice_date
    FROM invoices
    UNION ALL
    SELECT 'collected', source_row, payment_date, amount_paid, i.invoice_id, subscription_id,
           invoice_date
    FROM numbered p LEFT JOIN invoices i ON i.invoice_id = p.invoice_id
), paths AS (
    SELECT mart, source_row, day, coalesce(amount, 0) AS amount, recurring,
           CASE WHEN invoice_id IS NULL THEN '1no_invoice'
                WHEN invoice_date IS NULL THEN '2undated_invoice'
                WHEN s.subscription_id IS NULL THEN '3no_subscription'
                WHEN p.plan_id IS NULL THEN '4unknown_plan'
                WHEN coalesce(recurring, '') NOT IN ('monthly', 'yearly') THEN '5other_cadence'
                WHEN last_day(invoice_date) BETWEEN last_day(start_date)
                     AND last_day(coalesce(cancel_date, end_date, DATE '2025-12-31'))
                THEN '7booked_' || recurring
                ELSE '6month_not_covered' END AS fate
    FROM traced t
    LEFT JOIN subscriptions s ON s.subscription_id = t.subscription_id
    LEFT JOIN plans p ON p.plan_id = s.plan_id
), fates AS (
    SELECT mart, day, amount,
           if(count_if(fate > '7') > 1, 'booked_repeatedly', max(fate)[2:]) AS outcome,
           sum(if(fate > '7', amount / if(recurring = 'yearly', 12, 1), 0)) AS booked
    FROM paths GROUP BY mart, source_row, day, amount
)
SELECT mart, date_trunc('month', day)::DATE AS source_month, outcome, count(*) AS row_count,
       sum(amount) AS source_amount, sum(booked) AS booked_amount
FROM fates GROUP BY ALL
