SELECT invoice_month, payment_method, len(delays) AS payment_count, delays[-1] AS max_days,
       delays[(len(delays) * 50 + 99) // 100] AS p50_days,
       delays[(len(delays) * 90 + 99) // 100] AS p90_days,
       delays[(len(delays) * 99 + 99) // 100] AS p99_days
FROM (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, payment_method,
           list_sort(list((payment_date - invoice_date)::INT)) AS delays
    FROM {latest_payments} JOIN {latest_invoices} USING (invoice_id)
    WHERE payment_status = 'success' AND amount_paid > 0
      AND payment_date IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
