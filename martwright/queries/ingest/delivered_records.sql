-- uses: delivered_files
SELECT source, file_path, header, fields, len(fields) = len(header) AS is_complete,
       if(is_complete, map(header, [nullif(field, '') FOR field IN fields]), NULL) AS record
FROM (SELECT source, file_path, header, unnest(records[2:]) AS fields FROM delivered_files)
