WITH grants AS (
    SELECT *, coalesce(expiry_date, DATE 'infinity') AS last_day
    FROM {latest_subscription_discounts}
)
SELECT * FROM (
    SELECT sub_discount_id, unnest([
        if(s.subscription_id IS NULL, 'unknown_subscription', NULL),
        if(d.discount_id IS NULL, 'unknown_discount', NULL),
        if(applied_date < valid_from OR applied_date > valid_to, 'outside_validity', NULL),
        if(d.plan_id != s.plan_id, 'wrong_plan', NULL),
        if(d.product_id != p.product_id, 'wrong_product', NULL),
        if(expiry_date < applied_date, 'expiry_before_applied', NULL),
        if(g.applied_date <= g.last_day AND EXISTS (
            SELECT 1 FROM grants o
            WHERE o.subscription_id = g.subscription_id AND o.sub_discount_id != g.sub_discount_id
              AND o.applied_date <= least(o.last_day, g.last_day) AND g.applied_date <= o.last_day
        ), 'stacked', NULL)
    ]) AS rule, g.subscription_id, g.discount_id
    FROM grants g
    LEFT JOIN discounts d ON d.discount_id = g.discount_id
    LEFT JOIN {latest_subscriptions} s ON s.subscription_id = g.subscription_id
    LEFT JOIN plans p ON p.plan_id = s.plan_id
)
WHERE rule IS NOT NULL
