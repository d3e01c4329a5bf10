-- uses: stg_customers
SELECT customer_id AS customer_key, * EXCLUDE (customer_id, customer_zip_code_prefix) FROM stg_customers
