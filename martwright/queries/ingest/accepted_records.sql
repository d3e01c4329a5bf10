-- uses: delivered_records
SELECT source, file_path, record
FROM delivered_records delivered
WHERE is_complete AND NOT EXISTS (
    FROM declared_columns declared
    WHERE declared.source = delivered.source AND data_type <> 'VARCHAR'
      AND NOT regexp_full_match(record[column_name], '-?[0-9]{1,18}' || if(data_type = 'DOUBLE', '(\.[0-9]+)?', ''))
)
