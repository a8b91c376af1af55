WITH p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM edge_lines),
q AS (SELECT *, len(f) AS n, list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS v FROM p),
r AS (SELECT *, list_count(v) = n AS ok FROM q)
SELECT CASE WHEN n = 1 THEN 'node' ELSE 'edge' END AS kind, v[1] AS src, CASE WHEN n = 2 THEN v[2] END AS dst FROM r WHERE file_name LIKE 'graph/%' AND n IN (1, 2) AND ok
