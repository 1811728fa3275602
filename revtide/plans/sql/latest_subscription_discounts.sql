SELECT * FROM subscription_discounts
QUALIFY row_number() OVER (PARTITION BY sub_discount_id ORDER BY loaded_at DESC) = 1
