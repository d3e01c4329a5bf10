-- uses: stg_sellers
SELECT seller_id AS seller_key, seller_city, seller_state, seller_zip_code_prefix FROM stg_sellers
