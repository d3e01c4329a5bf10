-- uses: rfm_metrics, dim_products, stg_reviews, stg_payments
WITH persons AS (
    SELECT customer_unique_id, frequency, monetary,
           first(order_id ORDER BY order_purchase_timestamp, order_id) AS order_id
    FROM stg_orders JOIN dim_customers ON customer_id = customer_key JOIN rfm_metrics USING (customer_unique_id)
    WHERE year(order_purchase_date) BETWEEN 2016 AND 2018 AND order_id IN (SELECT order_id FROM stg_order_items)
    GROUP BY ALL
), found AS (
    SELECT order_key AS order_id, 'category' AS factor, category_name AS factor_value
    FROM fact_orders JOIN dim_products USING (product_key)
    UNION SELECT order_id, 'review_score', review_score::TEXT FROM stg_reviews
    UNION SELECT order_id, 'payment_type', payment_type FROM stg_payments
    UNION SELECT order_id, 'payment_installments', payment_installments::TEXT FROM stg_payments
    UNION SELECT order_id, 'delivery',
                 CASE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
                     WHEN true THEN 'late' WHEN false THEN 'on_time' END
    FROM stg_orders
)
SELECT factor, factor_value, count(*) AS customers, count(*) FILTER (frequency > 1) AS repeat_buyers,
       repeat_buyers / customers AS repeat_rate,
       repeat_rate / (SELECT nullif(avg((frequency > 1)::INT), 0) FROM rfm_metrics) AS lift,
       avg(monetary) AS avg_spend
FROM (
    SELECT *, unnest(['category', 'review_score', 'payment_type', 'payment_installments', 'delivery']) AS factor
    FROM persons
) LEFT JOIN (SELECT * FROM found WHERE factor_value IS NOT NULL) USING (order_id, factor)
GROUP BY factor, factor_value
