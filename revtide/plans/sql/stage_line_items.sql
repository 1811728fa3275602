SELECT line_item_id, invoice_id, plan_id, amount AS balance_adjustment,
       description AS adjustment_description, line_type
FROM line_items
