SELECT rule, seller_id, observed
FROM (
    SELECT seller_id, min(p) AS lowest, max(p) AS highest, sum(p) AS total, avg(p) AS mean, stddev_samp(p) AS spread
    FROM (SELECT seller_id, price::DECIMAL(18, 2) AS p FROM raw_order_items) GROUP BY ALL
), LATERAL (VALUES
    ('min_price', lowest::DOUBLE, lowest <= 0),
    ('max_price', highest, highest > 2000),
    ('sum_price', total, total NOT BETWEEN 100 AND 1000000),
    ('mean_price', mean, mean NOT BETWEEN 50 AND 200),
    ('stdev_price', spread, round(spread, 9) > 150)
) rules(rule, observed, offends)
WHERE offends
