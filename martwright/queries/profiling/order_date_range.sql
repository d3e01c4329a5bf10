SELECT min(order_purchase_timestamp::TIMESTAMP) AS earliest_order,
       max(order_purchase_timestamp::TIMESTAMP) AS latest_order,
       (latest_order::DATE - earliest_order::DATE)::INT AS date_range_days
FROM raw_orders
