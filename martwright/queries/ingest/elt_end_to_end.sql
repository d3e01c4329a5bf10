-- uses: loaded_orders as raw_orders, loaded_customers as raw_customers, loaded_order_items as raw_order_items
-- uses: rfm_segments
SELECT customer_unique_id, recency_days, frequency, monetary, segment FROM rfm_segments
