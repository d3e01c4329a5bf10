-- uses: fact_orders, warehouse_days
WITH sales AS (
    SELECT *, full_date - (day_of_week - 1) AS week_start_date FROM fact_orders JOIN warehouse_days USING (date_key)
), weeks AS (
    SELECT week_start_date, coalesce(sum(total_sale_amount), 0) AS revenue, count(DISTINCT order_key) AS order_count
    FROM (SELECT unnest(generate_series(min(week_start_date), max(week_start_date), INTERVAL 7 DAY))::DATE
          FROM sales) spine(week_start_date)
    LEFT JOIN sales USING (week_start_date)
    GROUP BY ALL
)
SELECT this.*, prior.revenue AS prior_year_revenue, this.revenue / nullif(prior.revenue, 0) AS growth_ratio
FROM weeks this LEFT JOIN weeks prior ON prior.week_start_date = this.week_start_date - 364
