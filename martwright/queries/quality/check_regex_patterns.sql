SELECT rule, review_id, order_id
FROM (SELECT *, review_comment_message AS v FROM raw_order_reviews), LATERAL (VALUES
    ('order_id_format', NOT regexp_full_match(order_id, '[0-9a-f]{32}')),
    ('content_any', NOT regexp_matches(v, '[A-Za-z0-9]')),
    ('sentence_all', NOT (regexp_matches(v, '^[A-Z]') AND regexp_matches(v, '[a-z] [a-z]'))),
    ('no_long_number', regexp_matches(v, '[0-9]{7}')),
    ('no_contact_all', regexp_matches(v, 'https?://|[a-z0-9]@[a-z]')),
    ('no_contact_any', regexp_matches(v, 'https?://') AND regexp_matches(v, '[a-z0-9]@[a-z]'))
) rules(rule, offends)
WHERE offends
