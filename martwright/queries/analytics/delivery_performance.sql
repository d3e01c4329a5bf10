-- uses: stg_orders, dim_customers
SELECT purchase_month, customer_state, count(*) AS order_rows,
       count(order_delivered_customer_date) AS delivered_rows,
       count(*) FILTER (delay > 0) AS late_rows,
       avg(delay) FILTER (delay > 0) AS avg_days_late,
       avg(approval) FILTER (approval >= 0) / 86400 AS avg_approval_days,
       avg(handover) FILTER (handover >= 0) / 86400 AS avg_handover_days,
       avg(transit) FILTER (transit >= 0) / 86400 AS avg_transit_days,
       quantile_cont(delivery, 0.5) FILTER (delivery >= 0) / 86400 AS median_delivery_days,
       quantile_cont(delivery, 0.9) FILTER (delivery >= 0) / 86400 AS p90_delivery_days
FROM (
    SELECT *, date_trunc('month', order_purchase_date)::DATE AS purchase_month,
           (SELECT min(customer_state) FROM dim_customers WHERE customer_key = customer_id) AS customer_state,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
           epoch(order_approved_at) - epoch(order_purchase_timestamp) AS approval,
           epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS handover,
           epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date) AS transit,
           epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp) AS delivery
    FROM stg_orders
)
GROUP BY purchase_month, customer_state
