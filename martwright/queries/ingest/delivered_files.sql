-- uses: declared_columns
-- Each chosen file as a list of records, each a list of unquoted fields.
SELECT file_path, regexp_extract(file_path, '(?:^|/)([a-z_]+)_[0-9]+\.csv$', 1) AS source,
       [[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR record IN regexp_extract_all(ltrim(content, chr(65279)), '(?:[^"\r\n]|"[^"]*")+')] AS records,
       [lower(name) FOR name IN records[1]] AS header
FROM landing_files
WHERE modified_at > TIMESTAMP '2000-01-01' AND source IN (SELECT source FROM declared_columns)
