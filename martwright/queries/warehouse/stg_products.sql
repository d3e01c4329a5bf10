SELECT * FROM raw_products WHERE product_id IS NOT NULL
