SELECT *, (price + freight_value)::DECIMAL(24, 9) AS total_item_value
FROM (
    SELECT * REPLACE (shipping_limit_date::TIMESTAMP AS shipping_limit_date,
                      price::DECIMAL(18, 2)::DECIMAL(24, 9) AS price,
                      freight_value::DECIMAL(18, 2)::DECIMAL(24, 9) AS freight_value)
    FROM raw_order_items
)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
