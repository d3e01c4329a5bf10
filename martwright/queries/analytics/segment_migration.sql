-- uses: purchases
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(full_date)), max(full_date), INTERVAL 1 MONTH))::DATE
        AS first_day
    FROM purchases
), persons AS (
    SELECT first_day, customer_unique_id,
           max(max(full_date)) OVER (PARTITION BY first_day) + 1 - max(full_date) AS recency_days,
           count(DISTINCT order_key) AS frequency, coalesce(sum(total_sale_amount), 0) AS monetary,
           sum(total_sale_amount) FILTER (full_date >= first_day) AS spend
    FROM months JOIN purchases ON full_date <= last_day(first_day)
    GROUP BY first_day, customer_unique_id
), scores AS (
    SELECT *, count(*) OVER (PARTITION BY first_day) AS everyone,
           5 - 5 * (rank() OVER (PARTITION BY first_day ORDER BY recency_days) - 1) // everyone AS r_score,
           1 + 5 * (rank() OVER (PARTITION BY first_day ORDER BY frequency) - 1) // everyone AS f_score,
           1 + 5 * (rank() OVER (PARTITION BY first_day ORDER BY monetary) - 1) // everyone AS m_score
    FROM persons
), segments AS (
    SELECT *, CASE WHEN recency_days > 400 THEN 'At-Risk Customers'
                   WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
                   WHEN f_score >= 4 THEN 'Loyal Customers'
                   WHEN least(r_score, m_score) >= 4 THEN 'Potential Loyalists'
                   WHEN r_score >= 4 AND frequency = 1 THEN 'Promising'
                   ELSE 'Need Attention' END AS segment
    FROM scores
)
SELECT this.first_day AS month, coalesce(earlier.segment, 'New') AS from_segment, this.segment AS to_segment,
       count(*) AS customers, coalesce(sum(this.spend), 0) AS revenue
FROM segments this LEFT JOIN segments earlier
    ON earlier.customer_unique_id = this.customer_unique_id AND earlier.first_day + INTERVAL 1 MONTH = this.first_day
GROUP BY ALL
