WITH e AS (SELECT follower_id AS s, followee_id AS d, count(*) AS m FROM follows
           WHERE follower_id <= 40000 AND followee_id <= 40000 GROUP BY 1, 2)
SELECT (SELECT coalesce(sum(x.m * y.m), 0) FROM e x JOIN e y ON x.d = y.s)::BIGINT AS path2,
       (SELECT coalesce(sum(x.m * y.m * z.m), 0) FROM e x JOIN e y ON x.d = y.s JOIN e z ON y.d = z.s AND z.d = x.s)::BIGINT AS triangles
