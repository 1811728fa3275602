SELECT *
FROM {latest_subscriptions}
JOIN (SELECT subscription_id, min(loaded_at) AS first_loaded_at FROM subscriptions GROUP BY ALL)
USING (subscription_id)
