WITH sub_plans AS (FROM {subscription_plans}), offenders AS (
    SELECT 'subscription_plans' AS model, check_name, column_name, s.*
    FROM sub_plans s, LATERAL (VALUES
        ('not_null', 'subscription_id', s.subscription_id IS NULL),
        ('unique', 'subscription_id',
         s.subscription_id IN (SELECT subscription_id FROM sub_plans GROUP BY 1 HAVING count(*) > 1)),
        ('relationships', 'subscription_id',
         s.subscription_id NOT IN (SELECT subscription_id FROM subscriptions)),
        ('relationships', 'plan_id', s.plan_id NOT IN (SELECT plan_id FROM plans))
    ) checks(check_name, column_name, broken)
    WHERE broken
    UNION ALL BY NAME
    SELECT 'subscription_collections' AS model, 'relationships' AS check_name,
           'subscription_id' AS column_name, *
    FROM {subscription_collections}
    WHERE subscription_id NOT IN (SELECT subscription_id FROM sub_plans)
    UNION ALL BY NAME
    SELECT 'movement_events' AS model, 'not_null' AS check_name, 'movement_amount' AS column_name, *
    FROM {movement_events} WHERE movement_amount IS NULL
)
SELECT model, check_name, column_name, subscription_id, customer_id, plan_id, billing_month,
       movement_type
FROM offenders
