-- uses: accepted_records
SELECT unnest(from_json(to_json(record), '{
    "customer_id": "VARCHAR", "customer_unique_id": "VARCHAR", "customer_zip_code_prefix": "VARCHAR",
    "customer_city": "VARCHAR", "customer_state": "VARCHAR"}'))
FROM accepted_records WHERE source = 'customers'
