WITH e AS (SELECT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <= 40000 AND followee_id <= 40000)
SELECT x.s AS a, x.d AS b, y.d AS c FROM e x JOIN e y ON x.d = y.s
