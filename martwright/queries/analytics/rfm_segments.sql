-- uses: rfm_scores
SELECT *, CASE WHEN recency_days > 400 THEN 'At-Risk Customers'
               WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
               WHEN f_score >= 4 THEN 'Loyal Customers'
               WHEN least(r_score, m_score) >= 4 THEN 'Potential Loyalists'
               WHEN r_score >= 4 AND frequency = 1 THEN 'Promising'
               ELSE 'Need Attention' END AS segment
FROM rfm_scores
