WITH spans AS (
    SELECT plan_id, worth, start_date, coalesce(stop_date, DATE '9999-12-31') AS stops
    FROM {latest_subscription_plans} WHERE start_date < stops
), calendar AS (
    SELECT plan_id,
           unnest(generate_series(min(start_date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE
               AS report_date
    FROM spans GROUP BY plan_id
)
SELECT plan_id, report_date,
       count(*) FILTER (start_date = report_date) AS started,
       count(*) FILTER (stops = report_date) AS stopped,
       count(*) FILTER (start_date <= report_date AND report_date < stops) AS live_subscriptions,
       sum(if(start_date <= report_date AND report_date < stops, worth, 0)) AS mrr
FROM calendar JOIN spans USING (plan_id)
GROUP BY plan_id, report_date
