-- uses: accepted_records
SELECT unnest(from_json(to_json(record), '{
    "order_id": "VARCHAR", "order_item_id": "BIGINT", "product_id": "VARCHAR", "seller_id": "VARCHAR",
    "shipping_limit_date": "VARCHAR", "price": "DOUBLE", "freight_value": "DOUBLE"}'))
FROM accepted_records WHERE source = 'order_items'
