SELECT rule, common_value, value_count, common_value IS NULL OR list_contains(expected, common_value) AS passed
FROM (
    (SELECT 'top_status', order_status, count(*), ['delivered'] FROM raw_orders
     GROUP BY order_status ORDER BY count(*) DESC, order_status NULLS LAST LIMIT 1)
    UNION ALL
    (SELECT 'second_payment_type', payment_type, count(*), ['credit_card', 'debit_card'] FROM raw_order_payments
     GROUP BY payment_type ORDER BY count(*) DESC, payment_type NULLS LAST LIMIT 1 OFFSET 1)
    UNION ALL
    (SELECT 'third_price', price::DECIMAL(18, 2)::VARCHAR, count(*), ['49.90', '99.90'] FROM raw_order_items
     GROUP BY price ORDER BY count(*) DESC, price NULLS LAST LIMIT 1 OFFSET 2)
    UNION ALL
    (SELECT 'top_freight', freight_value::DECIMAL(18, 2)::VARCHAR, count(*), ['0.00'] FROM raw_order_items
     GROUP BY freight_value ORDER BY count(*) DESC, freight_value NULLS LAST LIMIT 1)
    UNION ALL
    (SELECT 'top_message', review_comment_message, count(*), ['ok'] FROM raw_order_reviews
     GROUP BY review_comment_message ORDER BY count(*) DESC, review_comment_message NULLS LAST LIMIT 1)
) ranked(rule, common_value, value_count, expected)
