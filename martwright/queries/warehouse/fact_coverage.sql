-- uses: stg_orders
SELECT CASE WHEN order_id IS NULL OR product_id IS NULL OR seller_id IS NULL THEN 'item lacks an id'
            WHEN (SELECT count(*) FROM stg_orders WHERE order_id = item.order_id) > 1 THEN 'counted more than once'
            WHEN order_id IN (SELECT order_id FROM stg_orders) THEN 'counted once'
            WHEN trim(order_id, pad) IN (SELECT order_id FROM stg_orders) THEN 'padded order id'
            WHEN trim(order_id, pad) IN (SELECT trim(order_id, pad) FROM raw_orders, padding)
                THEN 'order lacks a customer'
            ELSE 'unknown order' END AS outcome,
       count(*) AS item_rows,
       coalesce(sum(price::DECIMAL(18, 2) + freight_value::DECIMAL(18, 2)), 0)::DECIMAL(38, 9) AS amount
FROM raw_order_items item, padding
GROUP BY outcome
