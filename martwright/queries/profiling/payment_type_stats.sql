SELECT payment_type, payment_count,
       ((sign(cents) * ((2 * abs(cents) + n) // nullif(2 * n, 0)))::BIGINT * 0.01)::DECIMAL(24, 2) AS avg_value
FROM (
    SELECT payment_type, count(*) AS payment_count, count(payment_value) AS n,
           sum(round(payment_value * 100)::BIGINT) AS cents
    FROM raw_order_payments GROUP BY ALL
)
