-- Every cell of the nine raw tables, as text.
SELECT 'customers' AS table_name, *
FROM (SELECT customer_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'products', * FROM (SELECT product_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'plans', * FROM (SELECT plan_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM plans)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'subscriptions', *
FROM (SELECT subscription_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM subscriptions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'invoices', * FROM (SELECT invoice_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM invoices)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'payments', * FROM (SELECT payment_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'line_items', *
FROM (SELECT line_item_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM line_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'discounts', *
FROM (SELECT discount_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM discounts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'subscription_discounts', *
FROM (SELECT sub_discount_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM subscription_discounts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
