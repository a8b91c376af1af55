WITH p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM edge_lines),
q AS (SELECT *, len(f) AS n, list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS v FROM p),
r AS (SELECT *, list_count(v) = n AS ok FROM q)
SELECT CASE WHEN n = 3 THEN 'path' ELSE 'edge' END AS kind, v[1] AS a, v[2] AS b, CASE WHEN n = 3 THEN v[3] END AS c FROM r WHERE (file_name LIKE 'paths/%' OR file_name LIKE 'graph/edges-%') AND n IN (2, 3) AND ok
