SELECT discount_id, date_trunc('month', invoice_date)::DATE AS invoice_month, discount_code,
       count(*) AS uses, count(DISTINCT subscription_id) AS subscription_count, sum(cost) AS cost
FROM {grant_uses}
GROUP BY ALL
