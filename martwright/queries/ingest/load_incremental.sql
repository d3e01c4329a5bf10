-- uses: accepted_records
SELECT file_path, source, count(*) AS rows_loaded, count(DISTINCT record[column_name]) AS distinct_keys
FROM accepted_records JOIN declared_columns USING (source)
WHERE declared_position = 1
GROUP BY ALL
