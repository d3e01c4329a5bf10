-- uses: raw_table_keys
SELECT table_name, true AS found, row_count, key_column, distinct_keys, row_count - distinct_keys AS duplicate_keys
FROM raw_table_keys
UNION ALL SELECT 'total', true, sum(row_count)::BIGINT, NULL, NULL, NULL FROM raw_table_keys
