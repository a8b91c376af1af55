WITH c AS (SELECT followee_id AS user_id, count(*)::BIGINT AS followers FROM follows GROUP BY 1),
t AS (SELECT row_number() OVER (ORDER BY followers DESC, user_id) AS position, user_id, followers FROM c)
SELECT position::INTEGER AS position, t.user_id, followers, u.handle
FROM t LEFT JOIN users u ON u.user_id = t.user_id WHERE position <= 100
