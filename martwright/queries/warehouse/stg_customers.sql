-- uses: padding
SELECT trim(customer_id, pad) AS customer_id,
       trim(customer_unique_id, pad) AS customer_unique_id,
       customer_zip_code_prefix::BIGINT AS customer_zip_code_prefix,
       lower(trim(customer_city, pad)) AS customer_city,
       upper(trim(customer_state, pad)) AS customer_state
FROM raw_customers, padding
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
