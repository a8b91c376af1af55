WITH s AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id)
SELECT x.a AS user_id, count(*)::BIGINT AS following, count(y.a)::BIGINT AS mutual, count(y.a)::DOUBLE / count(*) AS reciprocity
FROM s x LEFT JOIN s y ON y.a = x.b AND y.b = x.a GROUP BY x.a
