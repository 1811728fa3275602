SELECT billing_month, sum(month_ago) AS opening_mrr,
       sum(if(billing_month = cohort_month, mrr, 0)) AS new_mrr,
       sum(if(billing_month > cohort_month AND month_ago = 0, mrr, 0)) AS reactivation_mrr,
       sum(if(month_ago > 0, greatest(mrr - month_ago, 0), 0)) AS expansion_mrr,
       sum(if(mrr > 0, greatest(month_ago - mrr, 0), 0)) AS contraction_mrr,
       sum(if(mrr = 0, month_ago, 0)) AS churned_mrr,
       sum(mrr) AS closing_mrr
FROM {customer_months}
GROUP BY billing_month
