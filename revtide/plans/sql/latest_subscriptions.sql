SELECT * FROM subscriptions
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY loaded_at DESC) = 1
