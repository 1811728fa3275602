WITH s AS (
    SELECT subscription_id AS row_id, loaded_at, CASE
        WHEN rank() OVER newest > 1 THEN 'superseded'
        WHEN row_number() OVER newest > 1 THEN 'repeated'
        WHEN customer_id IS NULL OR plan_id IS NULL OR start_date IS NULL OR status IS NULL
            THEN 'missing_value'
        WHEN status NOT IN ('active', 'cancelled', 'upgraded', 'downgraded') THEN 'bad_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers)
          OR plan_id NOT IN (SELECT plan_id FROM plans) THEN 'orphan'
    END AS reason
    FROM subscriptions WINDOW newest AS (PARTITION BY subscription_id ORDER BY loaded_at DESC)
), i AS (
    SELECT invoice_id AS row_id, loaded_at, CASE
        WHEN rank() OVER newest > 1 THEN 'superseded'
        WHEN row_number() OVER newest > 1 THEN 'repeated'
        WHEN subscription_id IS NULL OR invoice_date IS NULL OR total_due IS NULL
          OR invoice_status IS NULL THEN 'missing_value'
        WHEN subscription_id NOT IN (SELECT s.row_id FROM s WHERE s.reason IS NULL) THEN 'orphan'
    END AS reason
    FROM invoices WINDOW newest AS (PARTITION BY invoice_id ORDER BY loaded_at DESC)
), p AS (
    SELECT payment_id AS row_id, loaded_at, CASE
        WHEN rank() OVER newest > 1 THEN 'superseded'
        WHEN row_number() OVER newest > 1 THEN 'repeated'
        WHEN invoice_id IS NULL OR payment_date IS NULL OR amount_paid IS NULL
          OR payment_method IS NULL OR payment_status IS NULL THEN 'missing_value'
        WHEN payment_status NOT IN ('success', 'pending', 'failed')
          OR payment_method NOT IN ('Credit', 'Debit', 'Paypal', 'N/A') THEN 'bad_value'
        WHEN invoice_id NOT IN (SELECT i.row_id FROM i WHERE i.reason IS NULL) THEN 'orphan'
    END AS reason
    FROM payments WINDOW newest AS (PARTITION BY payment_id ORDER BY loaded_at DESC)
)
SELECT 'subscriptions' AS table_name, * FROM s WHERE reason IS NOT NULL
UNION ALL SELECT 'invoices', * FROM i WHERE reason IS NOT NULL
UNION ALL SELECT 'payments', * FROM p WHERE reason IS NOT NULL
