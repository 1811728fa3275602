WITH declared AS (
    SELECT table_name, column_name, unnest([
        if(must_be_filled, 'not_null', NULL), if(must_be_unique, 'unique', NULL),
        if(accepted IS NULL, NULL, 'accepted_values'), if(parent IS NULL, NULL, 'relationships')
    ]) AS check_name
    FROM {source_columns}
), offenders AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM {check_not_null}
    UNION ALL SELECT table_name, column_name, 'unique' FROM {check_unique}
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM {check_accepted_values}
    UNION ALL SELECT table_name, column_name, 'relationships' FROM {check_relationships}
), grain AS {check_model_grain}, base AS {subscription_plans}, counted AS (
    SELECT table_name AS model, check_name, column_name, count(o.check_name) AS failures
    FROM declared LEFT JOIN offenders o USING (table_name, column_name, check_name)
    WHERE check_name IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'subscription_mrr', 'unique_combination', 'subscription_id,billing_month', count(*)
    FROM grain WHERE model = 'subscription_mrr'
    UNION ALL
    SELECT 'subscription_collections', 'unique_combination', 'subscription_id,billing_month',
           count(*)
    FROM grain WHERE model = 'subscription_collections'
    UNION ALL
    SELECT 'movement_events', 'unique_combination', 'subscription_id,movement_type', count(*)
    FROM grain WHERE model = 'movement_events'
    UNION ALL
    SELECT 'subscription_plans', 'not_null', 'subscription_id', count(*)
    FROM base WHERE subscription_id IS NULL
    UNION ALL
    SELECT 'subscription_plans', 'unique', 'subscription_id', count(*)
    FROM (SELECT 1 FROM base GROUP BY subscription_id HAVING count(subscription_id) > 1)
    UNION ALL
    SELECT 'subscription_plans', 'relationships', 'subscription_id', count(subscription_id)
    FROM base ANTI JOIN subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'subscription_plans', 'relationships', 'plan_id', count(plan_id)
    FROM base ANTI JOIN plans USING (plan_id)
    UNION ALL
    SELECT 'subscription_collections', 'relationships', 'subscription_id', count(subscription_id)
    FROM {subscription_collections} ANTI JOIN base USING (subscription_id)
    UNION ALL
    SELECT 'movement_events', 'not_null', 'movement_amount', count(*)
    FROM {movement_events} WHERE movement_amount IS NULL
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counted
