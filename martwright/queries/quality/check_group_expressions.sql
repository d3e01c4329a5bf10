SELECT 'basket_size' AS rule, order_id, count(*)::DECIMAL(38, 9) AS observed
FROM raw_order_items GROUP BY order_id HAVING observed > 20
UNION ALL
SELECT 'one_review', order_id, count(*) AS observed FROM raw_order_reviews GROUP BY order_id HAVING observed <> 1
UNION ALL
SELECT 'payment_numbering', order_id, max(payment_sequential) - count(*) AS observed
FROM raw_order_payments GROUP BY order_id HAVING observed <> 0
UNION ALL
SELECT 'free_items_total', order_id,
       (sum(price::DECIMAL(18, 2)) + sum(freight_value::DECIMAL(18, 2)))::DECIMAL(38, 9) AS observed
FROM raw_order_items WHERE price <= 0 GROUP BY order_id HAVING observed <> 0
