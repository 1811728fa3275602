WITH spans AS (
    SELECT plan_id, (least(stop_date, DATE '2025-12-31') - start_date)::INT AS days,
           status = 'cancelled' AND stop_date <= DATE '2025-12-31' AS cancelled
    FROM {latest_subscription_plans} WHERE days >= 0
), steps AS (
    SELECT plan_id, duration_days, count(*) FILTER (days >= duration_days) AS at_risk,
           count(*) FILTER (days = duration_days AND cancelled) AS cancellations
    FROM (SELECT DISTINCT plan_id, days AS duration_days FROM spans WHERE cancelled)
    JOIN spans USING (plan_id)
    GROUP BY plan_id, duration_days
)
SELECT *,
       product(1 - cancellations / at_risk) OVER (PARTITION BY plan_id ORDER BY duration_days)
           AS survival
FROM steps
