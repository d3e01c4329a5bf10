SELECT 'seller_products' AS rule, seller_id AS group_value, count(DISTINCT product_id)::DOUBLE AS observed
FROM raw_order_items GROUP BY seller_id HAVING observed NOT BETWEEN 2 AND 50
UNION ALL
SELECT 'seller_orders', seller_id, count(DISTINCT order_id) AS observed
FROM raw_order_items GROUP BY seller_id HAVING observed <= 2
UNION ALL
SELECT 'seller_order_share', seller_id, count(DISTINCT order_id) / nullif(count(order_id), 0) AS observed
FROM raw_order_items GROUP BY seller_id HAVING observed < 0.5
UNION ALL
SELECT 'one_person', customer_id, count(DISTINCT customer_unique_id) AS observed
FROM raw_customers GROUP BY customer_id HAVING observed <> 1
UNION ALL
SELECT 'few_states', customer_unique_id, count(DISTINCT customer_state) AS observed
FROM raw_customers GROUP BY customer_unique_id HAVING observed >= 3
