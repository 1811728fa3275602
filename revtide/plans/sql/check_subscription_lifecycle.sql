WITH latest AS {latest_subscriptions}
SELECT * FROM (
    SELECT subscription_id, unnest([
        if(plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans),
           'unknown_plan', NULL),
        if(end_date < start_date, 'end_before_start', NULL),
        if(cancel_date < start_date, 'cancel_before_start', NULL),
        if(cancel_date > end_date, 'cancel_after_end', NULL),
        if(status = 'cancelled' AND cancel_date IS NULL, 'cancelled_without_date', NULL),
        if(status != 'cancelled' AND cancel_date IS NOT NULL, 'cancel_date_not_cancelled', NULL),
        if(status IN ('upgraded', 'downgraded') AND NOT EXISTS (
            SELECT 1 FROM latest n
            WHERE n.customer_id = s.customer_id AND n.start_date = s.end_date
              AND n.subscription_id != s.subscription_id
        ), 'switch_without_successor', NULL)
    ]) AS rule, customer_id
    FROM latest s
)
WHERE rule IS NOT NULL
