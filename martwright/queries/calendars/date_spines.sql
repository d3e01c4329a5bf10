SELECT spine, row_number() OVER (PARTITION BY spine ORDER BY period_start) AS position, period_start,
       (SELECT count(*) FROM raw_orders
        WHERE order_purchase_timestamp::TIMESTAMP >= period_start
          AND order_purchase_timestamp::TIMESTAMP < period_start + step) AS order_rows
FROM (
    SELECT spine, step, unnest(range(first, beyond, step)) AS period_start
    FROM (VALUES ('minute', INTERVAL 1 MINUTE, TIMESTAMP '2017-11-24', TIMESTAMP '2017-11-28'),
                 ('hour', INTERVAL 1 HOUR, TIMESTAMP '2018-10-04', TIMESTAMP '2018-11-02'),
                 ('day', INTERVAL 1 DAY, TIMESTAMP '2016-01-01', TIMESTAMP '2018-12-31'),
                 ('week', INTERVAL 7 DAY, TIMESTAMP '2017-11-02', TIMESTAMP '2018-10-28'),
                 ('month', INTERVAL 1 MONTH, TIMESTAMP '2016-01-01', TIMESTAMP '2018-12-01')
    ) spans(spine, step, first, beyond)
)
