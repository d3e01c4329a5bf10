WITH purchased AS (SELECT order_purchase_timestamp::TIMESTAMP AS t FROM raw_orders)
(SELECT 'daily' AS rule, unnest(range(min(t)::DATE, max(t)::DATE, INTERVAL 1 DAY)) AS period_start FROM purchased
 EXCEPT SELECT 'daily', t::DATE FROM purchased)
UNION ALL
(SELECT 'monthly', unnest(range(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH))
 FROM purchased
 EXCEPT SELECT 'monthly', date_trunc('month', t) FROM purchased)
UNION ALL
(SELECT 'six_hourly', t FROM range(DATE '2017-01-01', DATE '2018-10-01', INTERVAL 6 HOUR) spans(t) WHERE isodow(t) <= 5
 EXCEPT SELECT 'six_hourly', time_bucket(INTERVAL 6 HOUR, t) FROM purchased)
