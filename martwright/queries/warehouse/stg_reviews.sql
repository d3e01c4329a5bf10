SELECT order_id, * EXCLUDE (order_id, review_creation_date) FROM raw_order_reviews WHERE order_id IS NOT NULL
