SELECT 'customers' AS table_name, loaded_at FROM customers
UNION ALL SELECT 'subscriptions', loaded_at FROM subscriptions
UNION ALL SELECT 'invoices', loaded_at FROM invoices
UNION ALL SELECT 'payments', loaded_at FROM payments
UNION ALL SELECT 'line_items', loaded_at FROM line_items
UNION ALL SELECT 'subscription_discounts', loaded_at FROM subscription_discounts
