-- uses: dim_customers, dim_products, dim_sellers, warehouse_days as dim_date
SELECT *, if(failures = 0, 'pass', 'error') AS status
FROM (VALUES
    ('dim_customers', 'customer_key', 'not_null', (SELECT count(*) - count(customer_key) FROM dim_customers)),
    ('dim_products', 'product_key', 'not_null', (SELECT count(*) - count(product_key) FROM dim_products)),
    ('dim_sellers', 'seller_key', 'not_null', (SELECT count(*) - count(seller_key) FROM dim_sellers)),
    ('dim_date', 'date_key', 'not_null', (SELECT count(*) - count(date_key) FROM dim_date)),
    ('dim_customers', 'customer_key', 'unique',
     (SELECT count(customer_key) FROM (SELECT customer_key FROM dim_customers GROUP BY ALL HAVING count(*) > 1))),
    ('dim_products', 'product_key', 'unique',
     (SELECT count(product_key) FROM (SELECT product_key FROM dim_products GROUP BY ALL HAVING count(*) > 1))),
    ('dim_sellers', 'seller_key', 'unique',
     (SELECT count(seller_key) FROM (SELECT seller_key FROM dim_sellers GROUP BY ALL HAVING count(*) > 1))),
    ('dim_date', 'date_key', 'unique',
     (SELECT count(date_key) FROM (SELECT date_key FROM dim_date GROUP BY ALL HAVING count(*) > 1))),
    ('dim_customers', 'customer_state', 'length',
     (SELECT count(*) FROM dim_customers WHERE length(customer_state) <> 2)),
    ('dim_sellers', 'seller_state', 'length',
     (SELECT count(*) FROM dim_sellers WHERE length(seller_state) <> 2)),
    ('dim_date', 'date_key', 'length',
     (SELECT count(*) FROM dim_date WHERE length(date_key) <> 8)),
    ('dim_date', 'date_key', 'regex',
     (SELECT count(*) FROM dim_date WHERE NOT regexp_full_match(date_key, '[0-9]{8}'))),
    ('dim_date', 'month', 'between',
     (SELECT count(*) FROM dim_date WHERE month NOT BETWEEN 1 AND 12)),
    ('dim_date', 'quarter', 'between',
     (SELECT count(*) FROM dim_date WHERE quarter NOT BETWEEN 1 AND 4)),
    ('dim_date', 'day_of_week', 'between',
     (SELECT count(*) FROM dim_date WHERE day_of_week NOT BETWEEN 1 AND 7)),
    ('dim_customers', '*', 'row_count', (SELECT (count(*) NOT BETWEEN 90000 AND 110000)::INT FROM dim_customers)),
    ('dim_sellers', '*', 'row_count', (SELECT (count(*) NOT BETWEEN 3000 AND 4000)::INT FROM dim_sellers)),
    ('dim_date', '*', 'row_count', (SELECT (count(*) <> 1096)::INT FROM dim_date))
) counted(model, column_name, check_kind, failures)
