WITH p AS (SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM edge_lines),
q AS (SELECT *, len(f) AS n, list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS v FROM p),
r AS (SELECT *, list_count(v) = n AS ok FROM q)
SELECT v[2] AS user_id, count(*)::BIGINT AS followers FROM r WHERE file_name LIKE 'graph/edges-%' AND n = 2 AND ok AND v[2] % 100 = 0 GROUP BY 1
