SELECT plan_id, (date_trunc('month', invoice_date) + to_months(n))::DATE AS billing_month,
       sum(if(n = 0, total_due, 0)) AS billed, sum(total_due / 12) AS earned,
       sum(total_due / 12 * (11 - n)) AS deferred_balance
FROM (
    SELECT plan_id, invoice_date, total_due, unnest(range(12)) AS n
    FROM {latest_invoices} JOIN {latest_subscription_plans} USING (subscription_id)
    WHERE recurring = 'yearly' AND invoice_date IS NOT NULL AND total_due IS NOT NULL
)
GROUP BY ALL
