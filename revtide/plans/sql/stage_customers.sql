SELECT customer_id, customer_name, customer_email AS email, customer_address AS address,
       payment_method
FROM customers
