SELECT 'customers' AS model, count(*) AS n FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'plans', count(*) FROM plans
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'line_items', count(*) FROM line_items
UNION ALL SELECT 'discounts', count(*) FROM discounts
UNION ALL SELECT 'subscription_discounts', count(*) FROM subscription_discounts
UNION ALL SELECT 'subscription_plans', count(*) FROM {subscription_plans}
UNION ALL SELECT 'subscription_mrr', count(*) FROM {subscription_mrr}
UNION ALL SELECT 'subscription_collections', count(*) FROM {subscription_collections}
UNION ALL SELECT 'movement_events', count(*) FROM {movement_events}
UNION ALL SELECT 'gross_mrr_mart', count(*) FROM {gross_mrr_mart}
UNION ALL SELECT 'net_mrr_mart', count(*) FROM {net_mrr_mart}
UNION ALL SELECT 'collected_mrr_mart', count(*) FROM {collected_mrr_mart}
UNION ALL SELECT 'mrr_movements_mart', count(*) FROM {mrr_movements_mart}
