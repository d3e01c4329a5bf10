SELECT rule, order_id, payment_sequential, payment_type, payment_installments
FROM raw_order_payments, LATERAL (VALUES
    ('known_type',
     coalesce(payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'), true)),
    ('banned_type', payment_type IN ('not_defined', 'store_wallet')),
    ('single_installment',
     payment_type IN ('boleto', 'voucher', 'debit_card') AND coalesce(payment_installments NOT IN (0, 1), true))
) rules(rule, offends)
WHERE offends
