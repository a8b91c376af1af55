WITH s AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id)
SELECT u.user_id, u.handle,
  (SELECT count(*) FROM s WHERE s.b = u.user_id)::BIGINT AS followers,
  (SELECT count(*) FROM s WHERE s.a = u.user_id)::BIGINT AS following
FROM users u
