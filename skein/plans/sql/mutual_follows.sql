WITH s AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id)
SELECT x.a AS user_a, x.b AS user_b FROM s x JOIN s y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
