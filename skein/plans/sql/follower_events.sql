SELECT user_id, 0::BIGINT AS w FROM users
UNION ALL
SELECT followee_id, 1::BIGINT FROM follows
