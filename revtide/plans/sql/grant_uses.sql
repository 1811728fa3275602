SELECT discount_id, discount_code, subscription_id, invoice_id, invoice_date,
       coalesce(CASE discount_type
           WHEN 'percentage' THEN plan_price * discount_value / 100
           WHEN 'fixed' THEN CASE WHEN discount_value < plan_price THEN discount_value
                                  WHEN discount_value >= plan_price THEN plan_price END
       END, 0) AS cost
FROM {latest_subscription_discounts}
JOIN discounts USING (discount_id)
JOIN {latest_subscription_plans} USING (subscription_id)
JOIN {latest_invoices} USING (subscription_id)
WHERE invoice_date BETWEEN applied_date AND coalesce(expiry_date, DATE 'infinity')
QUALIFY is_recurring
     OR row_number() OVER (PARTITION BY sub_discount_id ORDER BY invoice_date, invoice_id) = 1
