-- uses: rfm_metrics
SELECT count(*) AS customers, count(*) FILTER (frequency = 1) AS one_time_buyers,
       count(*) FILTER (frequency > 1) AS repeat_buyers, avg(frequency) AS avg_frequency,
       100 * avg((frequency = 1)::INT) AS one_time_pct
FROM rfm_metrics
