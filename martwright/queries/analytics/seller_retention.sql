-- uses: stg_order_items, stg_orders, dim_customers, stg_reviews
WITH sales AS (
    SELECT * FROM stg_order_items JOIN stg_orders USING (order_id) WHERE year(order_purchase_date) BETWEEN 2016 AND 2018
), buyers AS (
    SELECT seller_id, customer_unique_id, count(DISTINCT order_id) AS orders
    FROM sales JOIN dim_customers ON customer_id = customer_key
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM buyers WHERE seller_id = seller_key) AS buyers,
       (SELECT count(*) FROM buyers WHERE seller_id = seller_key AND orders > 1) AS returning_buyers,
       (SELECT avg(review_score) FROM stg_reviews JOIN (SELECT DISTINCT seller_id, order_id FROM sales) USING (order_id)
        WHERE seller_id = seller_key AND review_score BETWEEN 1 AND 5) AS avg_review_score
FROM (
    SELECT seller_id AS seller_key,
           min(order_purchase_date) AS first_sale_date, max(order_purchase_date) AS last_sale_date,
           count(DISTINCT date_trunc('month', order_purchase_date))::INT AS active_months,
           count(*) AS items_sold, count(DISTINCT order_id) AS order_count,
           coalesce(sum(total_item_value), 0) AS revenue,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items
    FROM sales
    GROUP BY seller_id
)
