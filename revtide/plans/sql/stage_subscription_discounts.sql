SELECT sub_discount_id AS subscription_discount_id, subscription_id, discount_id,
       applied_date, expiry_date
FROM subscription_discounts
