SELECT product_id, product_name, product_description FROM products
