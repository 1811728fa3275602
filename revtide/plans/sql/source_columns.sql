SELECT table_name, column_name, data_type, table_name || '.' || column_name AS place,
       column_name != 'loaded_at' AND place NOT IN (
           'customers.customer_address', 'subscriptions.end_date', 'subscriptions.cancel_date',
           'line_items.plan_id', 'discounts.product_id', 'discounts.plan_id',
           'subscription_discounts.expiry_date'
       ) AS must_be_filled,
       (ordinal_position = 1 AND table_name != 'invoices')
           OR place IN ('customers.customer_email', 'discounts.discount_code') AS must_be_unique,
       CASE place
           WHEN 'customers.payment_method' THEN ['Credit', 'Debit', 'Paypal']
           WHEN 'payments.payment_method' THEN ['Credit', 'Debit', 'Paypal', 'N/A']
           WHEN 'payments.payment_status' THEN ['success', 'pending', 'failed']
           WHEN 'plans.plan_name' THEN ['Free', 'Pro', 'Premium']
           WHEN 'plans.recurring' THEN ['monthly', 'yearly']
           WHEN 'subscriptions.status' THEN ['active', 'cancelled', 'upgraded', 'downgraded']
           WHEN 'products.product_name' THEN ['Taskwend', 'Huddlemoor', 'Plotquill']
       END AS accepted,
       CASE WHEN place IN ('plans.product_id', 'discounts.product_id') THEN 'products'
            WHEN place = 'discounts.plan_id' THEN 'plans'
            WHEN place = 'subscriptions.customer_id' THEN 'customers'
            WHEN place = 'invoices.subscription_id' THEN 'subscriptions'
            WHEN place IN ('payments.invoice_id', 'line_items.invoice_id') THEN 'invoices'
       END AS parent
FROM information_schema.columns
WHERE table_name IN ('customers', 'products', 'plans', 'subscriptions', 'invoices', 'payments',
                     'line_items', 'discounts', 'subscription_discounts')
