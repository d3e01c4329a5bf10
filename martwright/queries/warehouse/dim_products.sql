-- uses: stg_products
SELECT product_id AS product_key, product_category_name AS category_name, product_weight_g AS weight_g
FROM stg_products
