-- The canonical tweets: one row per valid line, texts of numbers as their digits.
SELECT file_name, line_no, coalesce(json_extract_string(line, '$.id'), '') AS tweet_id,
       day,
       coalesce(json_extract_string(line, '$.lang'), '') AS lang,
       coalesce(json_extract_string(line, '$.user.id'), '') AS user_id,
       coalesce(json_extract_string(line, '$.user.name'), '') AS user_name,
       coalesce(list_filter(list_transform(json_extract(line, '$.entities.hashtags[*]'),
                                           lambda h: json_extract_string(h, '$.text')),
                            lambda t: t IS NOT NULL AND t <> ''), []) AS hashtags,
       json_extract_string(line, '$.created_at') AS created_at
FROM parsed_lines
WHERE reason IS NULL
