-- uses: stg_order_items, stg_orders
-- The freight share is worked out in whole numbers, since dividing decimals gives a double.
SELECT order_id || '-' || order_item_id AS order_item_sk,
       order_id AS order_key, product_id AS product_key, seller_id AS seller_key, customer_id AS customer_key,
       strftime(order_purchase_date, '%Y%m%d') AS date_key,
       price, freight_value, total_item_value AS total_sale_amount,
       (billionths::DECIMAL(24, 0) * 0.000000001)::DECIMAL(24, 9) AS freight_percentage
FROM (
    SELECT *, (freight_value * 100)::HUGEINT AS part, nullif((total_item_value * 100)::HUGEINT, 0) AS whole,
           sign(part * whole) * ((2000000000 * abs(part) + abs(whole)) // (2 * abs(whole))) AS billionths
    FROM stg_order_items JOIN stg_orders USING (order_id)
)
