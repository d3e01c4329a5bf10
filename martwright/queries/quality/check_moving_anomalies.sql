-- uses: fact_orders
WITH points AS (
    SELECT if(seller_key IS NULL, 'overall', 'seller') AS scope, seller_key AS seller_id,
           strptime(date_key, '%Y%m%d')::DATE AS day, coalesce(sum(total_sale_amount), 0) AS total,
           CASE WHEN total > 0 THEN ln(total) ELSE 0 END AS level
    FROM fact_orders WHERE date_key IS NOT NULL
    GROUP BY GROUPING SETS ((date_key), (date_key, seller_key))
), changes AS (
    SELECT * EXCLUDE (level), level - lag(level, 1, 0) OVER (PARTITION BY seller_id ORDER BY day) AS change FROM points
), trends AS (
    SELECT *, avg(change) OVER trend AS mean, stddev_samp(change) OVER trend AS spread FROM changes
    WINDOW trend AS (PARTITION BY seller_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (mean, spread), (change - mean) / spread AS z_score
FROM trends
WHERE day BETWEEN DATE '2017-11-17' AND DATE '2017-11-30' AND spread >= 1e-9 AND round(abs(z_score), 9) > 3
