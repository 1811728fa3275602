SELECT model, subscription_id, grain_value, count(*) AS n_rows
FROM (
    SELECT 'subscription_mrr' AS model, subscription_id, billing_month::VARCHAR AS grain_value
    FROM {subscription_mrr}
    UNION ALL
    SELECT 'subscription_collections', subscription_id, billing_month::VARCHAR
    FROM {subscription_collections}
    UNION ALL
    SELECT 'movement_events', subscription_id, movement_type FROM {movement_events}
)
GROUP BY ALL
HAVING count(*) > 1
