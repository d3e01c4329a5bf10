SELECT * FROM raw_sellers WHERE seller_id IS NOT NULL
