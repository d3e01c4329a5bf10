-- uses: accepted_records
SELECT source,
       (SELECT count(*) FROM delivered_files WHERE source = known.source) AS files,
       (SELECT count(*) FROM accepted_records WHERE source = known.source) AS rows_loaded,
       (SELECT count(*) FROM delivered_records WHERE source = known.source)
           - (SELECT count(*) FROM accepted_records WHERE source = known.source) AS rows_rejected,
       coalesce(nulls, 0) AS null_values, coalesce(characters, 0)::BIGINT AS text_chars
FROM (SELECT DISTINCT source FROM declared_columns) known
LEFT JOIN (
    SELECT source, count(*) - count(record[column_name]) AS nulls,
           sum(length(record[column_name])) FILTER (data_type = 'VARCHAR') AS characters
    FROM accepted_records JOIN declared_columns USING (source)
    GROUP BY source
) USING (source)
