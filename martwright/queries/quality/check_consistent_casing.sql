WITH spelled(column_name, text) AS (
    SELECT 'customer_city', customer_city FROM raw_customers
    UNION SELECT 'customer_state', customer_state FROM raw_customers
    UNION SELECT 'seller_city', seller_city FROM raw_sellers
    UNION SELECT 'product_category_name', product_category_name FROM raw_products
)
SELECT column_name, 'detail' AS scope, lower(text) AS lowered_value, count(*) AS spellings, 1::BIGINT AS lowered_values
FROM spelled GROUP BY column_name, lowered_value HAVING count(*) > 1
UNION ALL
SELECT column_name, 'summary', NULL, count(*), count(DISTINCT lower(text))
FROM spelled GROUP BY column_name HAVING count(*) <> count(DISTINCT lower(text))
