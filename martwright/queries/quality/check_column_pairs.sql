-- uses: padding
SELECT rule, order_id, order_status, order_purchase_timestamp
FROM (SELECT *, lower(trim(order_status, pad)) AS status FROM raw_orders, padding), LATERAL (VALUES
    ('approval_after_purchase', order_approved_at <= order_purchase_timestamp),
    ('carrier_after_approval', order_delivered_carrier_date < order_approved_at),
    ('delivery_after_carrier', order_delivered_customer_date < order_delivered_carrier_date),
    ('approved_same_day', order_approved_at[:10] <> order_purchase_timestamp[:10]),
    ('status_pair', if(order_delivered_customer_date IS NOT NULL, status <> 'delivered',
        status NOT IN ('shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')))
) rules(rule, offends)
WHERE offends
