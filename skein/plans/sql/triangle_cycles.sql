WITH s AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id)
SELECT x.a AS a, x.b AS b, y.b AS c FROM s x JOIN s y ON x.b = y.a JOIN s z ON y.b = z.a AND z.b = x.a
WHERE x.a < x.b AND x.a < y.b
