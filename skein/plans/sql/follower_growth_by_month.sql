SELECT followee_id AS user_id, CAST(date_trunc('month', followed_at) AS DATE) AS month, count(*)::BIGINT AS new_followers
FROM follows WHERE followed_at IS NOT NULL GROUP BY 1, 2
