-- uses: padding
SELECT * EXCLUDE (record_id, extracted_ms, received_at, pad), record_id
FROM order_feed, padding
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trim(order_id, pad) ORDER BY extracted_ms DESC, record_id DESC) = 1
UNION ALL
SELECT stored.*, NULL FROM raw_orders stored, padding
WHERE NOT EXISTS (FROM order_feed WHERE trim(order_id, pad) = trim(stored.order_id, pad))
