-- uses: delivered_records
SELECT source, column_name, count(DISTINCT file_path) AS files,
       count(*) FILTER (field <> '') AS filled_values,
       count(*) FILTER (regexp_full_match(field, '-?[0-9]{1,18}')) AS whole_values,
       count(*) FILTER (regexp_full_match(field, '-?[0-9]+\.[0-9]+')) AS decimal_values,
       CASE filled_values WHEN 0 THEN 'string' WHEN whole_values THEN 'bigint'
            WHEN whole_values + decimal_values THEN 'double' ELSE 'string' END AS inferred_type
FROM (
    SELECT source, file_path, unnest(header) AS column_name, unnest(fields) AS field
    FROM delivered_records WHERE is_complete
    UNION ALL SELECT source, file_path, unnest(header), NULL FROM delivered_files
)
GROUP BY source, column_name
