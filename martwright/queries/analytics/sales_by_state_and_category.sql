-- uses: fact_orders, warehouse_days, dim_customers, dim_products, dim_sellers
SELECT year, quarter, customer_state, category_name, count(*) AS items_sold,
       count(DISTINCT order_key) AS order_count, count(DISTINCT customer_unique_id) AS buyers,
       coalesce(sum(total_sale_amount), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight_total,
       count(*) FILTER (upper(trim(seller_state, pad)) = customer_state) AS same_state_items
FROM fact_orders JOIN warehouse_days USING (date_key) JOIN dim_customers USING (customer_key)
     JOIN dim_products USING (product_key) JOIN dim_sellers USING (seller_key), padding
GROUP BY ALL
