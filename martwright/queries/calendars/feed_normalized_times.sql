SELECT record_id, epoch_ms(extracted_ms) AS extracted_at,
       extracted_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS extracted_pacific,
       extracted_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS extracted_sao_paulo,
       (extracted_at + INTERVAL 12 HOUR)::DATE::TIMESTAMP AS nearest_midnight,
       (extracted_pacific + INTERVAL 12 HOUR)::DATE::TIMESTAMP AS nearest_pacific_midnight,
       floor(epoch(received_at))::BIGINT AS received_epoch
FROM order_feed
