SELECT rule, order_id, record_id, previous_record_id
FROM (
    SELECT order_id, record_id, lag(record_id) OVER history AS previous_record_id,
           extracted_ms <= lag(extracted_ms) OVER history AS extracted_increasing,
           order_estimated_delivery_date > lag(order_estimated_delivery_date) OVER history AS promise_decreasing
    FROM order_feed
    WINDOW history AS (PARTITION BY order_id ORDER BY record_id)
) UNPIVOT (offends FOR rule IN (extracted_increasing, promise_decreasing))
WHERE offends
