-- Value iteration: after 3,000 steps less than 1e-13 of the value is left out.
WITH RECURSIVE latest AS {latest_subscription_plans}, moves AS (
    SELECT plan_id, CASE
        WHEN billing_month < date_trunc('month', coalesce(cancel_date, end_date, DATE '2025-12-31'))
            THEN plan_id
        WHEN status IN ('upgraded', 'downgraded') THEN (
            SELECT arg_min(s.plan_id, s.subscription_id) FROM latest s
            WHERE s.customer_id = m.customer_id AND s.start_date = m.end_date
              AND s.subscription_id != m.subscription_id
        )
    END AS destination
    FROM {covered_months} m
    WHERE is_latest AND billing_month < DATE '2025-12-01'
), shares AS MATERIALIZED (
    SELECT plan_id, destination,
           coalesce(plan_price / if(recurring = 'yearly', 12, 1), 0) AS price,
           count(moves.plan_id) AS taken
    FROM plans LEFT JOIN moves USING (plan_id)
    GROUP BY ALL
), estimates AS (
    SELECT 0 AS step, plan_id, 0::BIGINT AS moves, 0::DOUBLE AS value FROM plans
    UNION ALL
    SELECT own.step + 1, s.plan_id, sum(taken)::BIGINT,
           price + 0.99 * coalesce(sum(taken * onward.value) / nullif(sum(taken), 0), 0)
    FROM shares s
    JOIN estimates own ON own.plan_id = s.plan_id
    LEFT JOIN estimates onward ON onward.plan_id = s.destination
    WHERE own.step < 3000
    GROUP BY own.step, s.plan_id, price
)
SELECT plan_id, moves, value AS lifetime_value FROM estimates WHERE step = 3000
