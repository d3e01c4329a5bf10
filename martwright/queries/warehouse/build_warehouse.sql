-- uses: stg_payments, stg_reviews, dim_customers, dim_products, dim_sellers, warehouse_days, fact_orders
SELECT 'stg_customers' AS model, 'view' AS materialization, count(*) AS row_count, 5 AS column_count,
       count(DISTINCT customer_id) AS distinct_keys FROM stg_customers
UNION ALL SELECT 'stg_orders', 'view', count(*), 9, count(DISTINCT order_id) FROM stg_orders
UNION ALL SELECT 'stg_order_items', 'view', count(*), 8, count(DISTINCT order_id) FROM stg_order_items
UNION ALL SELECT 'stg_payments', 'view', count(*), 5, count(DISTINCT order_id) FROM stg_payments
UNION ALL SELECT 'stg_products', 'view', count(*), 9, count(DISTINCT product_id) FROM stg_products
UNION ALL SELECT 'stg_reviews', 'view', count(*), 5, count(DISTINCT order_id) FROM stg_reviews
UNION ALL SELECT 'stg_sellers', 'view', count(*), 4, count(DISTINCT seller_id) FROM stg_sellers
UNION ALL SELECT 'dim_customers', 'table', count(*), 4, count(DISTINCT customer_key) FROM dim_customers
UNION ALL SELECT 'dim_products', 'table', count(*), 3, count(DISTINCT product_key) FROM dim_products
UNION ALL SELECT 'dim_sellers', 'table', count(*), 4, count(DISTINCT seller_key) FROM dim_sellers
UNION ALL SELECT 'dim_date', 'table', count(*), 7, count(DISTINCT date_key) FROM warehouse_days
UNION ALL SELECT 'fact_orders', 'table', count(*), 10, count(DISTINCT order_item_sk) FROM fact_orders
