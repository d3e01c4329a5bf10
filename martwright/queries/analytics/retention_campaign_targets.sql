-- uses: rfm_segments, dim_products
SELECT customer_unique_id, campaign, monetary,
       row_number() OVER (PARTITION BY campaign ORDER BY monetary DESC, customer_unique_id) AS priority,
       (SELECT category_name FROM purchases JOIN dim_products USING (product_key)
        WHERE customer_unique_id = rfm_segments.customer_unique_id AND category_name IS NOT NULL
        GROUP BY category_name ORDER BY coalesce(sum(total_sale_amount), 0) DESC, category_name LIMIT 1) AS top_category
FROM rfm_segments
JOIN (VALUES ('At-Risk Customers', 'win_back'), ('Champions', 'protect'), ('Promising', 'second_purchase'))
    campaigns(segment, campaign) USING (segment)
