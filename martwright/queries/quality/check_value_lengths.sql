SELECT rule, row_id, length(text)::INT AS value_length
FROM (
    SELECT 'state_length', customer_id, customer_state, 2, 2 FROM raw_customers
    UNION ALL SELECT 'zip_length', customer_id, customer_zip_code_prefix, 5, 5 FROM raw_customers
    UNION ALL SELECT 'city_length', customer_id, customer_city, 2, 40 FROM raw_customers
    UNION ALL SELECT 'message_length', review_id, review_comment_message, 2, 200 FROM raw_order_reviews
) rules(rule, row_id, text, shortest, longest)
WHERE length(text) NOT BETWEEN shortest AND longest
