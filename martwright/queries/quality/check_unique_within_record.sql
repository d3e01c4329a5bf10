SELECT rule, row_id, list_unique(cells)::INT AS distinct_values
FROM (
    SELECT 'stage_times', order_id, 4,
           [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]
    FROM raw_orders
    UNION ALL
    SELECT 'product_sides', product_id, 1, [product_length_cm, product_height_cm, product_width_cm]::VARCHAR[]
    FROM raw_products
) rules(rule, row_id, fewest_filled, cells)
WHERE list_count(cells) >= fewest_filled AND list_unique(cells) < len(cells)
