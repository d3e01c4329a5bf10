-- uses: monthly_sales
SELECT this.year, this.month, this.revenue, prior.revenue AS prior_year_revenue,
       this.revenue / nullif(prior.revenue, 0) AS growth_ratio,
       this.revenue = (SELECT max(revenue) FROM monthly_sales) AS is_peak,
       (SELECT sum(revenue) FROM monthly_sales) AS total_revenue
FROM monthly_sales this LEFT JOIN monthly_sales prior ON prior.year = this.year - 1 AND prior.month = this.month
