SELECT * EXCLUDE loaded_at,
       payment_status = 'success' AS succeeded, payment_status = 'failed' AS failed,
       if(succeeded, coalesce(round(amount_paid * 100), 0), 0)::BIGINT AS received
FROM {latest_payments}
