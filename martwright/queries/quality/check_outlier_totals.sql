SELECT *
FROM (
    SELECT *, avg(total) OVER peers AS mean_total, stddev_samp(total) OVER peers AS stdev_total,
           (total - mean_total) / nullif(stdev_total, 0) AS z_score
    FROM (
        SELECT group_column, group_value, sum(price::DECIMAL(18, 2))::DECIMAL(38, 9) AS total
        FROM raw_order_items UNPIVOT INCLUDE NULLS (group_value FOR group_column IN (order_id, product_id, seller_id))
        GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY group_column)
)
WHERE round(abs(z_score), 9) > 3
