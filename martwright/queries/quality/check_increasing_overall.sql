SELECT record_id, extracted_ms, lag(record_id) OVER feed AS previous_record_id,
       lag(extracted_ms) OVER feed AS previous_extracted_ms
FROM order_feed
WINDOW feed AS (ORDER BY record_id)
QUALIFY extracted_ms < previous_extracted_ms
