WITH v AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
od AS (SELECT follower_id AS id, count(*)::DOUBLE AS od FROM follows GROUP BY 1),
l AS (SELECT follower_id AS s, followee_id AS d, count(*)::DOUBLE / any_value(od.od) AS w FROM follows JOIN od ON od.id = follower_id GROUP BY 1, 2),
r0 AS (SELECT v.id, 1.0 / n.n AS rank, od.id IS NULL AS dangling FROM v, n LEFT JOIN od ON od.id = v.id),
r1 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r0 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r0 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r0 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
SELECT id, rank FROM r1
