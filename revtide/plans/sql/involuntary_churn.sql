WITH attempts AS (
    SELECT * FROM {latest_invoices} JOIN {payments_in_cents} USING (invoice_id)
    WHERE succeeded OR failed
), causes AS (
    SELECT plan_id, cancel_date, monthly_price,
           CASE WHEN failed THEN 'involuntary' WHEN succeeded THEN 'voluntary'
                ELSE 'never_charged' END AS cause
    FROM {latest_subscription_plans} s
    LEFT JOIN attempts a ON a.subscription_id = s.subscription_id AND payment_date <= cancel_date
    WHERE status = 'cancelled' AND cancel_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.subscription_id ORDER BY payment_date DESC, payment_id DESC
    ) = 1
)
SELECT plan_id, date_trunc('month', cancel_date)::DATE AS billing_month, cause,
       count(*) AS cancellations, sum(monthly_price) AS churned_mrr
FROM causes
GROUP BY ALL
