-- uses: fact_orders, dim_customers, dim_products, dim_sellers, warehouse_days
SELECT *, if(failures = 0, 'pass', 'error') AS status
FROM (VALUES
    ('fact_orders', 'order_item_sk', 'not_null', (SELECT count(*) - count(order_item_sk) FROM fact_orders)),
    ('fact_orders', 'order_key', 'not_null', (SELECT count(*) - count(order_key) FROM fact_orders)),
    ('fact_orders', 'customer_key', 'not_null', (SELECT count(*) - count(customer_key) FROM fact_orders)),
    ('fact_orders', 'product_key', 'not_null', (SELECT count(*) - count(product_key) FROM fact_orders)),
    ('fact_orders', 'seller_key', 'not_null', (SELECT count(*) - count(seller_key) FROM fact_orders)),
    ('fact_orders', 'date_key', 'not_null', (SELECT count(*) - count(date_key) FROM fact_orders)),
    ('fact_orders', 'order_item_sk', 'unique',
     (SELECT count(order_item_sk) FROM (SELECT order_item_sk FROM fact_orders GROUP BY ALL HAVING count(*) > 1))),
    ('fact_orders', 'customer_key', 'relationships',
     (SELECT count(*) FROM fact_orders WHERE customer_key NOT IN (SELECT customer_key FROM dim_customers))),
    ('fact_orders', 'product_key', 'relationships',
     (SELECT count(*) FROM fact_orders WHERE product_key NOT IN (SELECT product_key FROM dim_products))),
    ('fact_orders', 'seller_key', 'relationships',
     (SELECT count(*) FROM fact_orders WHERE seller_key NOT IN (SELECT seller_key FROM dim_sellers))),
    ('fact_orders', 'date_key', 'relationships',
     (SELECT count(*) FROM fact_orders WHERE date_key NOT IN (SELECT date_key FROM warehouse_days))),
    ('fact_orders', 'date_key', 'regex',
     (SELECT count(*) FROM fact_orders WHERE NOT regexp_full_match(date_key, '[0-9]{8}'))),
    ('fact_orders', 'price', 'between',
     (SELECT count(*) FROM fact_orders WHERE price <= 0)),
    ('fact_orders', 'freight_value', 'between',
     (SELECT count(*) FROM fact_orders WHERE freight_value < 0)),
    ('fact_orders', 'total_sale_amount', 'between',
     (SELECT count(*) FROM fact_orders WHERE total_sale_amount <= 0)),
    ('fact_orders', 'freight_percentage', 'between',
     (SELECT count(*) FROM fact_orders WHERE freight_percentage NOT BETWEEN 0 AND 1)),
    ('fact_orders', 'price', 'mean_between', (SELECT if(avg(price) NOT BETWEEN 50 AND 200, 1, 0) FROM fact_orders)),
    ('fact_orders', '*', 'row_count', (SELECT (count(*) NOT BETWEEN 100000 AND 130000)::INT FROM fact_orders))
) counted(model, column_name, check_kind, failures)
