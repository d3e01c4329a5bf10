SELECT *, count(*) AS occurrences
FROM (
    SELECT 'order_key', order_id, NULL::BIGINT FROM raw_orders WHERE order_id IS NOT NULL
    UNION ALL SELECT 'review_key', review_id, NULL FROM raw_order_reviews WHERE review_id IS NOT NULL
    UNION ALL SELECT 'item_key', order_id, order_item_id FROM raw_order_items
              WHERE order_id IS NOT NULL OR order_item_id IS NOT NULL
    UNION ALL SELECT 'payment_key', order_id, payment_sequential FROM raw_order_payments
              WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
) keys(rule, id_value, position_value)
GROUP BY ALL HAVING count(*) > 1
