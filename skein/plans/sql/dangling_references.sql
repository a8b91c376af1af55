WITH ids AS (SELECT follower_id AS id, 1 AS f, 0 AS e FROM follows UNION ALL SELECT followee_id, 0, 1 FROM follows)
SELECT id AS user_id, sum(f)::BIGINT AS as_follower, sum(e)::BIGINT AS as_followee
FROM ids WHERE id NOT IN (SELECT user_id FROM users) GROUP BY id
