SELECT order_purchase_timestamp::TIMESTAMP::DATE AS purchase_date, count(*) AS n FROM raw_orders GROUP BY ALL
