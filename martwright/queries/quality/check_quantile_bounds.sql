SELECT rule, group_value, observed
FROM (
    SELECT 'seller_median', seller_id, quantile_cont(price, 0.5), 50, 200 FROM raw_order_items GROUP BY seller_id
    UNION ALL
    SELECT 'seller_p95', seller_id, quantile_cont(price, 0.95), NULL, 500 FROM raw_order_items GROUP BY seller_id
    UNION ALL
    SELECT 'type_median', payment_type, quantile_cont(payment_value, 0.5), 100, 150
    FROM raw_order_payments GROUP BY payment_type
    UNION ALL
    SELECT 'overall_p99', NULL, quantile_cont(payment_value, 0.99), NULL, 500 FROM raw_order_payments
) rules(rule, group_value, observed, lowest, highest)
WHERE round(observed, 6) < lowest OR round(observed, 6) > highest
