-- uses: delivered_files
SELECT file_path, source, len(header)::INT AS column_count, len(expected)::INT AS expected_count,
       array_to_string(list_sort([upper(c) FOR c IN expected IF NOT list_contains(header, c)]), ',') AS missing_columns,
       array_to_string(list_sort([upper(c) FOR c IN header IF NOT list_contains(expected, c)]), ',') AS extra_columns,
       (len([c FOR c, i IN header IF c IS DISTINCT FROM expected[i]])
           + len([c FOR c, i IN expected IF c IS DISTINCT FROM header[i]]))::INT AS position_mismatches
FROM delivered_files
JOIN (SELECT source, list(column_name ORDER BY declared_position) AS expected FROM declared_columns GROUP BY source)
    USING (source)
WHERE header <> expected
