SELECT rule, order_id, order_item_id, shipping_limit_date, price, freight_value
FROM (SELECT *, price::DECIMAL(18, 2) + freight_value::DECIMAL(18, 2) AS total FROM raw_order_items), LATERAL (VALUES
    ('price_positive', price <= 0),
    ('freight_range', freight_value NOT BETWEEN 0 AND 200),
    ('total_range', total <= 0 OR total >= 10000),
    ('freight_ratio', price > 0 AND freight_value > price),
    ('deadline_range', year(shipping_limit_date::TIMESTAMP) NOT BETWEEN 2016 AND 2018)
) rules(rule, offends)
WHERE offends
