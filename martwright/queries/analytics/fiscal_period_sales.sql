-- uses: fact_orders, fiscal_calendar
SELECT *, sum(revenue) OVER (PARTITION BY fiscal_year_number ORDER BY fiscal_period_number) AS year_to_date_revenue
FROM (
    SELECT fiscal_year_number, fiscal_period_number, coalesce(sum(total_sale_amount), 0) AS revenue,
           count(*) AS items_sold, count(DISTINCT order_key) AS order_count
    FROM fact_orders JOIN fiscal_calendar ON date_key = strftime(date_day, '%Y%m%d')
    GROUP BY ALL
)
