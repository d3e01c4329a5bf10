SELECT table_name[5:] AS source, column_name, ordinal_position AS declared_position, data_type
FROM information_schema.columns
WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_order_items', 'raw_order_payments', 'raw_order_reviews',
                     'raw_products', 'raw_sellers', 'raw_category_translation')
