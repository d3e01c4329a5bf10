SELECT seller_id, product_id, max(shipping_limit_date::TIMESTAMP) AS latest_time
FROM raw_order_items
WHERE shipping_limit_date <= '2018-11-01 00:00:00' AND seller_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING latest_time < TIMESTAMP '2018-11-01' - INTERVAL 90 DAY
