SELECT order_purchase_timestamp[:7] AS month, count(*) AS order_count FROM raw_orders GROUP BY ALL
