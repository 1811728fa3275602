SELECT discount_id, discount_code, discount_type, discount_value,
       valid_from AS discount_valid_from, valid_to AS discount_valid_to,
       product_id, plan_id, is_recurring
FROM discounts
