SELECT * FROM line_items
QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY loaded_at DESC) = 1
