SELECT * EXCLUDE loaded_at, coalesce(round(total_due * 100), 0)::BIGINT AS due_cents
FROM {latest_invoices}
