WITH judged AS (
    SELECT run_number, table_name AS input,
           CASE WHEN run_number = 1 OR table_name <> 'invoices' THEN status
                WHEN max_loaded_at >= TIMESTAMP '2026-01-01 10:00:00' THEN 'pass'
                WHEN max_loaded_at >= TIMESTAMP '2026-01-01 08:00:00' THEN 'warn'
                ELSE 'error' END AS verdict
    FROM {source_freshness}, (VALUES (1), (2)) runs(run_number)
    WHERE run_number = 1 OR table_name <> 'subscription_discounts'
), worst AS (
    SELECT run_number, model,
           arg_max(verdict, list_position(['pass', 'warn', 'error'], verdict)) AS verdict
    FROM (FROM {model_inputs} UNION SELECT input, input FROM judged) JOIN judged USING (input)
    GROUP BY ALL
), gated AS (
    SELECT *, model LIKE '%mart' OR model = 'movement_events' AS is_stored
    FROM {model_sizes} CROSS JOIN (VALUES (1), (2)) runs(run_number)
    LEFT JOIN worst USING (run_number, model)
    WHERE model NOT IN ('subscription_plans', 'subscription_mrr', 'subscription_collections')
)
SELECT run_number, model AS table_name, coalesce(verdict, 'exempt') AS freshness,
       CASE WHEN is_stored THEN if(verdict = 'error', 'held', 'built') END AS action,
       CASE WHEN NOT is_stored
              OR bool_or(verdict <> 'error') OVER (PARTITION BY model ORDER BY run_number)
            THEN n END AS row_count
FROM gated
