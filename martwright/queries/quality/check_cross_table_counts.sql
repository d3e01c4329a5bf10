SELECT *, abs(left_value - right_value) AS difference, left_value = right_value AS passed
FROM (VALUES
    ('orders_to_customers', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM raw_customers)),
    ('items_to_orders', (SELECT count(*) FROM raw_order_items), (SELECT 2 * count(*) FROM raw_orders)),
    ('first_items_to_first_payments', (SELECT count(*) FROM raw_order_items WHERE order_item_id = 1),
                                      (SELECT count(*) FROM raw_order_payments WHERE payment_sequential = 1)),
    ('paid_orders', (SELECT count(DISTINCT order_id) FROM raw_orders),
                    (SELECT count(DISTINCT order_id) FROM raw_order_payments)),
    ('active_sellers', (SELECT count(DISTINCT seller_id) FROM raw_order_items),
                       (SELECT count(DISTINCT seller_id) FROM raw_sellers))
) counts(rule, left_value, right_value)
