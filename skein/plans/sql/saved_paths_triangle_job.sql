WITH f AS (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS x FROM edge_lines WHERE file_name LIKE 'paths/%' OR file_name LIKE 'graph/edges-%'),
     v AS (SELECT list_transform(x, lambda s: try_cast(s AS BIGINT)) AS n FROM f WHERE list_bool_and(list_transform(x, lambda s: regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS BIGINT) IS NOT NULL)))
SELECT p.n[1] AS a, p.n[2] AS b, p.n[3] AS c FROM v p JOIN v e ON len(p.n) = 3 AND len(e.n) = 2 AND e.n[1] = p.n[3] AND e.n[2] = p.n[1]
