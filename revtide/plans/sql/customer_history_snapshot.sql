SELECT customer_id, (row_number() OVER in_time)::INT AS version,
       customer_name, customer_email, customer_address, payment_method,
       loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT *, [customer_name, customer_email, customer_address, payment_method] AS details
    FROM (SELECT DISTINCT * FROM customers)
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY loaded_at)
