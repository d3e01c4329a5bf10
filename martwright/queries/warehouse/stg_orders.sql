-- uses: padding
SELECT trim(order_id, pad) AS order_id,
       trim(customer_id, pad) AS customer_id,
       lower(trim(order_status, pad)) AS order_status,
       order_purchase_timestamp::TIMESTAMP AS order_purchase_timestamp,
       order_purchase_timestamp::TIMESTAMP::DATE AS order_purchase_date,
       COLUMNS('^order_(approved|delivered|estimated)_')::TIMESTAMP
FROM raw_orders, padding
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
