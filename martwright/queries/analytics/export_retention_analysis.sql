-- uses: monthly_sales, category_performance, rfm_segments
SELECT 'monthly_sales' AS export_name, count(*) AS row_count, coalesce(sum(revenue), 0) AS total_amount
FROM monthly_sales
UNION ALL
SELECT 'top_categories', count(*), coalesce(sum(revenue), 0)
FROM (FROM category_performance ORDER BY revenue DESC, category_name LIMIT 15)
UNION ALL
SELECT 'rfm_segments', count(*), coalesce(sum(monetary), 0) FROM rfm_segments
