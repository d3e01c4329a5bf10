-- uses: fact_orders, dim_products
SELECT category_name,
       coalesce((SELECT min(category_english) FROM raw_category_translation
                 WHERE product_category_name = category_name), category_name) AS category_english,
       revenue, items_sold, avg_price,
       rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank,
       rank() OVER (ORDER BY items_sold DESC)::INT AS items_rank
FROM (
    SELECT category_name, coalesce(sum(total_sale_amount), 0) AS revenue,
           count(*) AS items_sold, avg(price) AS avg_price
    FROM fact_orders JOIN dim_products USING (product_key)
    WHERE category_name IS NOT NULL
    GROUP BY ALL
)
