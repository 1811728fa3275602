WITH latest AS {latest_subscriptions}
SELECT billing_month, plan_id, movement_type, count(*) AS event_count,
       sum(movement_amount) AS amount
FROM (WITH subscriptions AS (FROM latest) FROM {movement_events})
GROUP BY ALL
