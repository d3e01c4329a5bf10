SELECT order_status, order_count, ((20000 * order_count + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS pct
FROM (SELECT order_status, count(*) AS order_count FROM raw_orders GROUP BY ALL),
     (SELECT count(*) AS n FROM raw_orders)
