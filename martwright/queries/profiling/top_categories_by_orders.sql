SELECT product_category_name, count(DISTINCT order_id) AS order_count
FROM raw_order_items JOIN raw_products USING (product_id)
WHERE product_category_name IS NOT NULL
GROUP BY ALL ORDER BY order_count DESC, product_category_name LIMIT 15
