-- uses: padding
WITH found(rule, set_value) AS (
    SELECT 'status_within', lower(trim(order_status, pad)) FROM raw_orders, padding
    UNION SELECT 'installments_cover', payment_installments::VARCHAR FROM raw_order_payments
    UNION SELECT 'type_equal', lower(trim(payment_type, pad)) FROM raw_order_payments, padding
), declared(rule, set_value) AS (
    SELECT 'status_within',
           unnest(['delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'])
    UNION SELECT 'installments_cover', unnest(range(1, 13))::VARCHAR
    UNION SELECT 'type_equal', unnest(['credit_card', 'boleto', 'voucher', 'debit_card', 'bank_transfer'])
)
SELECT *, 'unexpected' AS problem FROM (FROM found EXCEPT FROM declared) WHERE rule <> 'installments_cover'
UNION ALL SELECT *, 'missing' FROM (FROM declared EXCEPT FROM found) WHERE rule <> 'status_within'
