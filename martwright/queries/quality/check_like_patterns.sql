SELECT rule, row_id, v AS checked_value
FROM (SELECT product_id AS row_id, product_category_name AS v FROM raw_products), LATERAL (VALUES
    ('category_shape', v NOT LIKE '%_de_%'),
    ('category_any', NOT regexp_matches(v, '(viagem|praia|inverno|bolso|varanda)$')),
    ('category_all', v NOT LIKE '%s_de%' OR v NOT LIKE '%a%')
) rules(rule, offends)
WHERE offends
UNION ALL
SELECT rule, row_id, v
FROM (SELECT review_id AS row_id, review_comment_message AS v FROM raw_order_reviews), LATERAL (VALUES
    ('no_address', v LIKE '%_@_%'),
    ('no_contact_all', v LIKE '%@%' OR v LIKE '%http%'),
    ('no_contact_any', v LIKE '%@%' AND v LIKE '%http%')
) rules(rule, offends)
WHERE offends
