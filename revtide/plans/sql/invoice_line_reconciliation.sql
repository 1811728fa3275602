SELECT invoice_id,
       CASE WHEN lines IS NULL THEN 'no_lines' WHEN due IS NULL THEN 'no_invoice'
            ELSE 'mismatch' END AS issue,
       coalesce(due, 0) AS due_cents, coalesce(total, 0) AS line_cents,
       coalesce(lines, 0) AS line_count, due_cents - line_cents AS difference_cents
FROM (SELECT invoice_id, coalesce(round(total_due * 100), 0)::BIGINT AS due FROM {latest_invoices})
FULL JOIN (
    SELECT invoice_id, sum(coalesce(round(amount * 100), 0))::BIGINT AS total, count(*) AS lines
    FROM {latest_line_items} WHERE invoice_id IS NOT NULL GROUP BY ALL
) USING (invoice_id)
WHERE due IS DISTINCT FROM total
