-- uses: accepted_records
SELECT unnest(from_json(to_json(record), '{
    "order_id": "VARCHAR", "customer_id": "VARCHAR", "order_status": "VARCHAR", "order_purchase_timestamp": "VARCHAR",
    "order_approved_at": "VARCHAR", "order_delivered_carrier_date": "VARCHAR",
    "order_delivered_customer_date": "VARCHAR", "order_estimated_delivery_date": "VARCHAR"}'))
FROM accepted_records WHERE source = 'orders'
