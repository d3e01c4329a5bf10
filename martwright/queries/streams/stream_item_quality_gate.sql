SELECT coalesce(nullif(concat_ws(',',
           if(order_id IS NULL OR product_id IS NULL OR seller_id IS NULL, 'null_id', NULL),
           if(price <= 0, 'bad_price', NULL),
           if(freight_value < 0, 'bad_freight', NULL),
           if(product_id IS NOT NULL AND NOT known_product, 'unknown_product', NULL),
           if(seller_id IS NOT NULL AND NOT known_seller, 'unknown_seller', NULL)), ''), 'accepted') AS verdict,
       count(*) AS item_rows, coalesce(sum(price::DECIMAL(18, 2)), 0)::DECIMAL(38, 9) AS price_total
FROM (
    SELECT *, EXISTS (FROM raw_products WHERE product_id = item.product_id) AS known_product,
           EXISTS (FROM raw_sellers WHERE seller_id = item.seller_id) AS known_seller
    FROM raw_order_items item
)
GROUP BY ALL
