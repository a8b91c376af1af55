WITH t AS (SELECT post_id, text FROM posts WHERE text IS NOT NULL AND text <> ''),
l AS (SELECT post_id, unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')) AS line FROM t)
SELECT line AS value FROM l
