WITH RECURSIVE latest AS {latest_subscriptions}, linked AS (
    SELECT s.subscription_id, s.plan_id, s.start_date, min(p.subscription_id) AS predecessor_id
    FROM latest s
    LEFT JOIN latest p
           ON p.customer_id = s.customer_id AND p.end_date = s.start_date
          AND p.start_date < s.start_date AND p.status IN ('upgraded', 'downgraded')
    GROUP BY ALL
), chains AS (
    SELECT subscription_id, predecessor_id, subscription_id AS root_id, plan_id AS root_plan_id,
           start_date AS root_start_date, 0 AS depth
    FROM linked WHERE predecessor_id IS NULL
    UNION ALL
    SELECT l.subscription_id, l.predecessor_id, root_id, root_plan_id, root_start_date, depth + 1
    FROM linked l JOIN chains c ON c.subscription_id = l.predecessor_id
)
SELECT * FROM chains
