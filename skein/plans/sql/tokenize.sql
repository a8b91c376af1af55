WITH t AS (SELECT post_id, text FROM posts WHERE text IS NOT NULL AND text <> ''),
l AS (SELECT post_id, unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')) AS line FROM t),
k AS (SELECT post_id, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT post_id, word FROM k
