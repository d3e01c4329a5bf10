-- uses: padding
SELECT rule, order_id, customer_id, order_status, order_delivered_customer_date
FROM (SELECT *, lower(trim(order_status, pad)) AS status FROM raw_orders, padding), LATERAL (VALUES
    ('order_id_filled', order_id IS NULL),
    ('customer_id_filled', customer_id IS NULL),
    ('purchase_time_filled', order_purchase_timestamp IS NULL),
    ('delivered_has_date', status = 'delivered' AND order_delivered_customer_date IS NULL),
    ('canceled_has_no_date', status = 'canceled' AND order_delivered_customer_date IS NOT NULL)
) rules(rule, offends)
WHERE offends
