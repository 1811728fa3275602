WITH scheduled AS (
    SELECT * FROM {latest_subscription_plans}
    WHERE start_date IS NOT NULL AND recurring IN ('monthly', 'yearly')
), entries AS (
    SELECT subscription_id, start_date + to_months(n) AS day, 1 AS due, 0 AS found
    FROM (
        SELECT *, unnest(range(datediff('month', start_date, DATE '2025-12-31') + 1)) AS n
        FROM scheduled
    )
    WHERE (recurring = 'monthly' OR n % 12 = 0) AND (n = 0 OR stop_date IS NULL OR day < stop_date)
    UNION ALL
    SELECT subscription_id, invoice_date, 0, 1 FROM {latest_invoices}
)
SELECT subscription_id, date_trunc('month', day)::DATE AS billing_month, plan_id, plan_price,
       sum(due)::BIGINT AS bills_due, sum(found)::BIGINT AS invoices_found,
       CASE WHEN sum(found) = 0 THEN 'unbilled' WHEN sum(due) = 0 THEN 'unexpected'
            ELSE 'repeated' END AS issue
FROM entries JOIN scheduled USING (subscription_id)
WHERE day <= DATE '2025-12-31'
GROUP BY ALL
HAVING sum(due) != sum(found)
