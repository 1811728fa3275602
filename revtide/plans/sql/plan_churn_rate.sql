SELECT plan_id, billing_month, count(*) AS opening,
       count(*) FILTER (stop_month = billing_month AND status = 'cancelled') AS cancelled,
       count(*) FILTER (stop_month = billing_month AND status = 'upgraded') AS upgraded,
       count(*) FILTER (stop_month = billing_month AND status = 'downgraded') AS downgraded,
       cancelled / opening AS churn_rate
FROM (
    SELECT *, date_trunc('month', stop_date) AS stop_month, unnest(
        generate_series(date_trunc('month', start_date), DATE '2025-12-01', INTERVAL 1 MONTH)
    )::DATE AS billing_month
    FROM {latest_subscription_plans}
)
WHERE start_date < billing_month AND (stop_date IS NULL OR stop_date >= billing_month)
GROUP BY plan_id, billing_month
