-- uses: rfm_metrics
-- A quintile's cut point lies below a value once that fifth of all persons does.
SELECT customer_unique_id, recency_days, frequency, monetary,
       (5 - 5 * (rank() OVER (ORDER BY recency_days) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM rfm_metrics
