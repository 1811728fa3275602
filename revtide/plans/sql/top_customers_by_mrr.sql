SELECT billing_month, (row_number() OVER ranked)::INT AS mrr_rank, customer_id, customer_name, mrr,
       mrr / sum(mrr) OVER (PARTITION BY billing_month) AS share,
       sum(mrr) OVER ranked / sum(mrr) OVER (PARTITION BY billing_month) AS cumulative_share
FROM {customer_months} LEFT JOIN {latest_customers} USING (customer_id)
WHERE mrr > 0
WINDOW ranked AS (PARTITION BY billing_month ORDER BY mrr DESC, customer_id)
QUALIFY mrr_rank <= 20
