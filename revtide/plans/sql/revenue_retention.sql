SELECT billing_month, count(*) AS base_customers, sum(year_ago) AS base_mrr,
       sum(mrr) / base_mrr AS net_retention,
       sum(least(mrr, year_ago)) / base_mrr AS gross_retention,
       avg((mrr > 0)::INT) AS customer_retention
FROM {customer_months}
WHERE year_ago > 0
GROUP BY billing_month
