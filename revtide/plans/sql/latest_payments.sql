SELECT * FROM payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
