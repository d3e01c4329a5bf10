-- uses: stg_orders, stg_order_items, stg_payments, stg_reviews
SELECT order_id,
       (SELECT count(*) FROM stg_order_items WHERE order_id = o.order_id) AS item_count,
       coalesce((SELECT sum(total_item_value) FROM stg_order_items WHERE order_id = o.order_id), 0) AS item_total,
       (SELECT count(*) FROM stg_payments WHERE order_id = o.order_id) AS payment_count,
       coalesce((SELECT sum(payment_value) FROM stg_payments WHERE order_id = o.order_id), 0) AS payment_total,
       (SELECT payment_type FROM stg_payments WHERE order_id = o.order_id AND payment_type IS NOT NULL
        GROUP BY payment_type ORDER BY sum(payment_value) DESC, payment_type LIMIT 1) AS main_payment_type,
       (SELECT max(payment_installments) FROM stg_payments WHERE order_id = o.order_id) AS max_installments,
       (SELECT avg(review_score) FROM stg_reviews WHERE order_id = o.order_id AND review_score BETWEEN 1 AND 5)
           AS avg_review_score
FROM (SELECT DISTINCT order_id FROM stg_orders) o
