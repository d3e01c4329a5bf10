-- uses: fact_orders, warehouse_days, dim_customers
SELECT * FROM fact_orders JOIN warehouse_days USING (date_key) JOIN dim_customers USING (customer_key)
