WITH RECURSIVE inputs(model, input) AS (
    VALUES ('subscription_plans', 'subscriptions'), ('subscription_plans', 'plans'),
           ('subscription_mrr', 'subscription_plans'), ('subscription_mrr', 'invoices'),
           ('subscription_collections', 'subscription_plans'),
           ('subscription_collections', 'invoices'), ('subscription_collections', 'payments'),
           ('movement_events', 'subscription_plans'),
           ('gross_mrr_mart', 'subscription_mrr'), ('net_mrr_mart', 'subscription_mrr'),
           ('collected_mrr_mart', 'subscription_collections'),
           ('mrr_movements_mart', 'movement_events')
), reached(model, input) AS (
    SELECT * FROM inputs
    UNION
    SELECT r.model, i.input FROM reached r JOIN inputs i ON i.model = r.input
)
FROM reached
