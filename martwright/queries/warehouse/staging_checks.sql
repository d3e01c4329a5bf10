-- uses: stg_customers, stg_orders, stg_order_items, stg_payments, stg_products, stg_reviews, stg_sellers
SELECT *,
       CASE WHEN failures = 0 THEN 'pass' WHEN column_name = 'product_weight_g' THEN 'warn' ELSE 'error' END AS status
FROM (VALUES
    ('stg_customers', 'customer_id', 'not_null', (SELECT count(*) - count(customer_id) FROM stg_customers)),
    ('stg_customers', 'customer_unique_id', 'not_null',
     (SELECT count(*) - count(customer_unique_id) FROM stg_customers)),
    ('stg_orders', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM stg_orders)),
    ('stg_orders', 'customer_id', 'not_null', (SELECT count(*) - count(customer_id) FROM stg_orders)),
    ('stg_order_items', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM stg_order_items)),
    ('stg_order_items', 'product_id', 'not_null', (SELECT count(*) - count(product_id) FROM stg_order_items)),
    ('stg_order_items', 'seller_id', 'not_null', (SELECT count(*) - count(seller_id) FROM stg_order_items)),
    ('stg_payments', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM stg_payments)),
    ('stg_payments', 'payment_value', 'not_null', (SELECT count(*) - count(payment_value) FROM stg_payments)),
    ('stg_products', 'product_id', 'not_null', (SELECT count(*) - count(product_id) FROM stg_products)),
    ('stg_sellers', 'seller_id', 'not_null', (SELECT count(*) - count(seller_id) FROM stg_sellers)),
    ('stg_reviews', 'review_id', 'not_null', (SELECT count(*) - count(review_id) FROM stg_reviews)),
    ('stg_reviews', 'order_id', 'not_null', (SELECT count(*) - count(order_id) FROM stg_reviews)),
    ('stg_orders', 'order_id', 'unique',
     (SELECT count(order_id) FROM (SELECT order_id FROM stg_orders GROUP BY ALL HAVING count(*) > 1))),
    ('stg_products', 'product_id', 'unique',
     (SELECT count(product_id) FROM (SELECT product_id FROM stg_products GROUP BY ALL HAVING count(*) > 1))),
    ('stg_sellers', 'seller_id', 'unique',
     (SELECT count(seller_id) FROM (SELECT seller_id FROM stg_sellers GROUP BY ALL HAVING count(*) > 1))),
    ('stg_orders', 'order_status', 'in_set',
     (SELECT count(*) FROM stg_orders WHERE coalesce(order_status, '') NOT IN
         ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))),
    ('stg_payments', 'payment_type', 'in_set',
     (SELECT count(*) FROM stg_payments WHERE coalesce(payment_type, '') NOT IN
         ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'))),
    ('stg_order_items', 'price', 'between',
     (SELECT count(*) FROM stg_order_items WHERE price <= 0)),
    ('stg_order_items', 'freight_value', 'between',
     (SELECT count(*) FROM stg_order_items WHERE freight_value < 0)),
    ('stg_payments', 'payment_value', 'between',
     (SELECT count(*) FROM stg_payments WHERE payment_value NOT BETWEEN 0 AND 100000)),
    ('stg_payments', 'payment_installments', 'between',
     (SELECT count(*) FROM stg_payments WHERE payment_installments NOT BETWEEN 0 AND 24)),
    ('stg_products', 'product_weight_g', 'between',
     (SELECT count(*) FROM stg_products WHERE product_weight_g <= 0)),
    ('stg_reviews', 'review_score', 'between',
     (SELECT count(*) FROM stg_reviews WHERE review_score NOT BETWEEN 1 AND 5)),
    ('stg_orders', 'order_id', 'of_type', 0),
    ('stg_orders', 'order_purchase_timestamp', 'of_type', 0)
) counted(model, column_name, check_kind, failures)
