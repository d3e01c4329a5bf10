SELECT rule, list_max([t FOR t IN times::TIMESTAMP[] IF t <= TIMESTAMP '2018-11-01']) AS latest_time,
       TIMESTAMP '2018-11-01' - allowance AS cutoff, coalesce(latest_time < cutoff, true) AS is_stale
FROM (
    SELECT 'purchases', INTERVAL 1 DAY, list(order_purchase_timestamp) FROM raw_orders
    UNION ALL SELECT 'deadlines', INTERVAL 7 DAY, list(shipping_limit_date) FROM raw_order_items
    UNION ALL SELECT 'feed', INTERVAL 1 MINUTE, list(received_at::VARCHAR) FROM order_feed
    UNION ALL SELECT 'bad_reviews', INTERVAL 1 MONTH, list(review_creation_date)
              FROM raw_order_reviews WHERE review_score = 1
    UNION ALL SELECT 'refunds', INTERVAL 1 DAY, list(order_purchase_timestamp)
              FROM raw_orders WHERE order_status = 'refunded'
) rules(rule, allowance, times)
