-- uses: rfm_segments
SELECT segment, count(*) AS customers, 100 * count(*) / (SELECT count(*) FROM rfm_metrics) AS customer_pct,
       sum(monetary) AS revenue,
       100 * sum(monetary) / (SELECT nullif(sum(monetary), 0) FROM rfm_metrics) AS revenue_pct,
       avg(monetary) AS avg_spend, avg(recency_days) AS avg_recency_days
FROM rfm_segments
GROUP BY segment
