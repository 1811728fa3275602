SELECT table_name, loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (loaded_at::DATE - happened > 7) AS late_rows,
       max(loaded_at) AS max_loaded_at
FROM (
    SELECT 'subscriptions' AS table_name, loaded_at,
           greatest(start_date, end_date, cancel_date) AS happened,
           customer_id IS NULL OR plan_id IS NULL OR start_date IS NULL OR status IS NULL
               AS incomplete
    FROM subscriptions
    UNION ALL
    SELECT 'invoices', loaded_at, invoice_date,
           subscription_id IS NULL OR invoice_date IS NULL OR total_due IS NULL
               OR invoice_status IS NULL
    FROM invoices
    UNION ALL
    SELECT 'payments', loaded_at, payment_date,
           invoice_id IS NULL OR payment_date IS NULL OR amount_paid IS NULL
               OR payment_method IS NULL OR payment_status IS NULL
    FROM payments
)
GROUP BY ALL
