SELECT *
FROM payments
WHERE COLUMNS(*) IS NOT NULL
  AND payment_status IN ('success', 'pending', 'failed')
  AND payment_method IN ('Credit', 'Debit', 'Paypal', 'N/A')
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
