-- uses: fact_orders, warehouse_days
SELECT year, month, coalesce(sum(total_sale_amount), 0) AS revenue, count(DISTINCT order_key) AS order_count
FROM fact_orders JOIN warehouse_days USING (date_key)
GROUP BY ALL
