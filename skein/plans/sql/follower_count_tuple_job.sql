SELECT followee_id AS user_id, count(*)::BIGINT AS followers
FROM follows WHERE followee_id % 100 = 0 GROUP BY followee_id
