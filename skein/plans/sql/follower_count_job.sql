WITH p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM edge_lines),
q AS (SELECT *, len(f) AS n, list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS v FROM p),
r AS (SELECT *, list_count(v) = n AS ok FROM q)
SELECT user_id, sum(w)::BIGINT AS followers FROM (
  SELECT v[1] AS user_id, 0 AS w FROM r WHERE file_name LIKE 'graph/%' AND n = 1 AND ok AND v[1] % 100 = 0
  UNION ALL SELECT v[2], 1 FROM r WHERE file_name LIKE 'graph/%' AND n = 2 AND ok AND v[2] % 100 = 0
) GROUP BY user_id
