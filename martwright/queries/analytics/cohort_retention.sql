-- uses: purchases
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_unique_id, date_trunc('month', min(full_date))::DATE AS cohort_month
          FROM purchases GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_unique_id) AS active_customers, active_customers / cohort_size AS retention_rate,
       coalesce(sum(total_sale_amount), 0) AS revenue
FROM purchases JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
