SELECT 'raw_orders' AS table_name, count(*) AS row_count, 'order_id' AS key_column,
       count(DISTINCT order_id) AS distinct_keys FROM raw_orders
UNION ALL SELECT 'raw_customers', count(*), 'customer_id', count(DISTINCT customer_id) FROM raw_customers
UNION ALL SELECT 'raw_order_items', count(*), 'order_id', count(DISTINCT order_id) FROM raw_order_items
UNION ALL SELECT 'raw_order_payments', count(*), 'order_id', count(DISTINCT order_id) FROM raw_order_payments
UNION ALL SELECT 'raw_order_reviews', count(*), 'review_id', count(DISTINCT review_id) FROM raw_order_reviews
UNION ALL SELECT 'raw_products', count(*), 'product_id', count(DISTINCT product_id) FROM raw_products
UNION ALL SELECT 'raw_sellers', count(*), 'seller_id', count(DISTINCT seller_id) FROM raw_sellers
UNION ALL SELECT 'raw_category_translation', count(*), 'product_category_name', count(DISTINCT product_category_name)
          FROM raw_category_translation
