SELECT *, paying_customers / cohort_size AS customer_retention,
       mrr / max(if(months_since = 0, mrr, NULL)) OVER (PARTITION BY cohort_month) AS mrr_retention
FROM (
    SELECT cohort_month, datediff('month', cohort_month, billing_month)::INT AS months_since,
           count(*) AS cohort_size, count(*) FILTER (mrr > 0) AS paying_customers, sum(mrr) AS mrr
    FROM {customer_months}
    GROUP BY ALL
)
