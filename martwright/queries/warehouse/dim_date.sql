-- uses: warehouse_days, daily_order_rows
SELECT warehouse_days.*, coalesce(n, 0) AS order_rows
FROM warehouse_days LEFT JOIN daily_order_rows ON purchase_date = full_date
