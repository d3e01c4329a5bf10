-- uses: raw_table_keys
SELECT table_name, column_name, ordinal_position::INT AS position,
       replace(lower(data_type), 'varchar', 'string') AS data_type, row_count - filled AS null_count,
       ((20000 * null_count + row_count) // nullif(2 * row_count, 0) * 0.01)::DECIMAL(5, 2) AS null_percent
FROM (
    UNPIVOT (
        SELECT 'raw_orders' AS table_name, count(COLUMNS(*)) FROM raw_orders
        UNION ALL BY NAME SELECT 'raw_customers' AS table_name, count(COLUMNS(*)) FROM raw_customers
        UNION ALL BY NAME SELECT 'raw_order_items' AS table_name, count(COLUMNS(*)) FROM raw_order_items
        UNION ALL BY NAME SELECT 'raw_order_payments' AS table_name, count(COLUMNS(*)) FROM raw_order_payments
        UNION ALL BY NAME SELECT 'raw_order_reviews' AS table_name, count(COLUMNS(*)) FROM raw_order_reviews
        UNION ALL BY NAME SELECT 'raw_products' AS table_name, count(COLUMNS(*)) FROM raw_products
        UNION ALL BY NAME SELECT 'raw_sellers' AS table_name, count(COLUMNS(*)) FROM raw_sellers
        UNION ALL BY NAME SELECT 'raw_category_translation' AS table_name, count(COLUMNS(*))
                          FROM raw_category_translation
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE filled
)
JOIN raw_table_keys USING (table_name)
JOIN information_schema.columns USING (table_name, column_name)
