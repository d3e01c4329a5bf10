-- uses: padding
SELECT payments.* REPLACE (trim(order_id, pad) AS order_id,
                           lower(trim(payment_type, pad)) AS payment_type,
                           payment_value::DECIMAL(18, 2)::DECIMAL(24, 9) AS payment_value)
FROM raw_order_payments payments, padding
WHERE order_id IS NOT NULL AND payment_value >= 0
