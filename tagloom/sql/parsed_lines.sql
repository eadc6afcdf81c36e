-- Every raw line with its file day and, for dropped lines, the first failing rule.
SELECT file_name, line_no, line,
       CAST(strptime(regexp_extract(file_name, '^tweet_(\d{2}_\d{2}_\d{4})\.nljson$', 1), '%d_%m_%Y') AS DATE) AS day,
       CASE
         WHEN regexp_full_match(line, '[ \t\n\r\f\x0B]*') THEN 'blank'
         WHEN NOT json_valid(line) THEN 'unparsed'
         WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(line, '$.user') IS DISTINCT FROM 'OBJECT' THEN 'no_user'
         WHEN coalesce(json_type(line, '$.id'), '') IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR coalesce(json_type(line, '$.lang'), '') IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR coalesce(json_type(line, '$.created_at'), '') IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR coalesce(json_type(line, '$.user.id'), '') IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR coalesce(json_type(line, '$.user.name'), '') IN ('OBJECT', 'ARRAY', 'BOOLEAN')
           OR coalesce(json_type(line, '$.entities'), 'NULL') NOT IN ('OBJECT', 'NULL')
           OR coalesce(json_type(line, '$.entities.hashtags'), 'NULL') NOT IN ('ARRAY', 'NULL')
           OR (json_type(line, '$.entities.hashtags') = 'ARRAY'
               AND NOT coalesce(list_bool_and(list_transform(json_extract(line, '$.entities.hashtags[*]'),
                                                             lambda h: json_type(h) IN ('OBJECT', 'NULL'))), true))
           THEN 'bad_type'
       END AS reason
FROM tweet_lines
