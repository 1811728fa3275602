SELECT 'gross' AS mart, billing_month, product_id, plan_id, billing_type, gross_mrr AS amount
FROM {gross_mrr_mart}
UNION ALL
SELECT 'net', billing_month, product_id, plan_id, billing_type, net_mrr FROM {net_mrr_mart}
UNION ALL
SELECT 'collected', billing_month, product_id, plan_id, billing_type, collected_mrr
FROM {collected_mrr_mart}
UNION ALL
SELECT 'movements', billing_month, product_id, plan_id, billing_type, net_mrr_movement
FROM {mrr_movements_mart}
