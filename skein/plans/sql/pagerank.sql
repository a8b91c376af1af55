WITH v AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
od AS (SELECT follower_id AS id, count(*)::DOUBLE AS od FROM follows GROUP BY 1),
l AS (SELECT follower_id AS s, followee_id AS d, count(*)::DOUBLE / any_value(od.od) AS w FROM follows JOIN od ON od.id = follower_id GROUP BY 1, 2),
r0 AS (SELECT v.id, 1.0 / n.n AS rank, od.id IS NULL AS dangling FROM v, n LEFT JOIN od ON od.id = v.id),
r1 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r0 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r0 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r0 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r2 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r1 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r1 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r1 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r3 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r2 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r2 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r2 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r4 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r3 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r3 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r3 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r5 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r4 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r4 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r4 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r6 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r5 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r5 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r5 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r7 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r6 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r6 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r6 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r8 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r7 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r7 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r7 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r9 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r8 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r8 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r8 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
,
r10 AS (SELECT p.id, 0.15 / n.n + 0.85 * (coalesce(c.mass, 0.0) + (SELECT coalesce(sum(rank), 0.0) FROM r9 WHERE dangling) / n.n) AS rank, p.dangling
  FROM r9 p CROSS JOIN n LEFT JOIN (SELECT l.d AS id, sum(q.rank * l.w) AS mass FROM l JOIN r9 q ON q.id = l.s GROUP BY l.d) c ON c.id = p.id)
SELECT id, rank FROM r10
