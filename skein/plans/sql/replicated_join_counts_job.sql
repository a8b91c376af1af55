WITH k AS (SELECT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <= 40000 AND followee_id <= 40000),
m AS (SELECT s, d, count(*) AS m FROM k GROUP BY 1, 2),
i AS (SELECT d AS v, count(*) AS n FROM k GROUP BY 1),
o AS (SELECT s AS v, count(*) AS n FROM m GROUP BY 1)
SELECT (SELECT coalesce(sum(i.n * o.n), 0) FROM i JOIN o ON i.v = o.v)::BIGINT AS path2,
       (SELECT coalesce(sum(x.m), 0) FROM m x JOIN m y ON x.d = y.s JOIN m z ON y.d = z.s AND z.d = x.s)::BIGINT AS triangles
