-- uses: padding
SELECT epoch_ms(extracted_ms)::DATE AS day, lower(trim(order_status, pad)) AS order_status, count(*) AS records,
       count(*) FILTER (received_at > epoch_ms(extracted_ms) + INTERVAL 1 HOUR) AS late_records,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM order_feed), padding
GROUP BY ALL
